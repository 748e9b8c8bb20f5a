"""Mix sources to target weights with pivotal sampling, using only built-in Spark functions.

A source's target gives each of its documents the same expected number of copies, such as 1.3. The
integer part is guaranteed. Fractional parts are rounded pairwise: expected words are randomly
transferred between two documents until one is rounded up or down, and the other is then paired with
the next (Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method", 1998). Rounding runs as a tree aggregation: each node resolves a few dozen documents and
passes one to its parent, so no task processes a whole source. Each document's expected number of
copies is preserved, and every source deviates from its target by less than one document.

Sizes are word counts, split on ASCII whitespace. A null source is treated as its own source. Null
or blank text has size 0 and is never sampled. Ids may be null or duplicated; identical rows are all
counted and split their copies evenly. Random values are hashes of id, text and seed, so results are
deterministic regardless of input partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.rows import digest, partition_offsets, repeat, replicate_rows
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_ROWS_PER_PARTITION_ID = 1 << 33


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order, nulls last. The total budget is ``volume`` times
    the corpus word count, allocated by weight. Each source is capped at ``max_epochs`` times its
    own word count, and the excess is redistributed to the others.
    ``fan_in`` is the mean number of documents per node of the aggregation tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(*values, self.volume, self.max_epochs) < 0
            or self.fan_in < 2
        ):
            raise ValueError(
                "A recipe needs weights, no negative number and a fan-in of 2 or more"
            )


def mix_corpus(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy and all input columns preserved."""
    return replicate_rows(
        docs, _build_sampling_plan(docs, config, id_col, text_col, source_col)
    )


def compute_allocation(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, source ``target`` and ``copies``."""
    expanded_df = repeat(
        _build_sampling_plan(docs, config, id_col, text_col, source_col), "repeats"
    )
    copies_per_row = expr("(copies + copy) DIV repeats").alias("copies")
    source = col("source.name").alias(source_col)
    return expanded_df.select(
        col("id").alias(id_col), source, "size", "source_size", "target", copies_per_row
    )


def _build_sampling_plan(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    """Compute each distinct row's input count (``repeats``) and output count (``copies``)."""
    doc_sizes = docs.select(
        digest("*"),
        col(id_col).alias("id"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col(source_col).alias("name")).alias("source"),
        coalesce(regexp_count(text_col, lit(_WORD)), lit(0)).cast("long").alias("size"),
        xxhash64(lit(config.seed), id_col, text_col).alias("lot"),
    )
    units = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("repeats"))
    )
    sources = units.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        ceil(count("*") / config.fan_in).alias("leaves"),
    )
    sources = _with_targets(materialize(_with_weights(sources, config.weights)), config)
    epochs = least(try_divide("target", "source_size"), lit(config.max_epochs))
    expected_copies = when(col("size") > 0, epochs * col("repeats")).otherwise(0.0)
    units = join_lookup(units, sources, ["source"], spread_by=["digest"]).withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies - floor(expected_copies),
            "node": pmod("lot", "leaves"),
        }
    )
    return _pivotal_sample(
        units, sources.agg(F.max("leaves")).first()[0] or 1, config.fan_in
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    name = col("source.name")
    if isinstance(weights, Mapping):
        cases = [
            when(name.eqNullSafe(key), float(weight)) for key, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    position_cols = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id() % _ROWS_PER_PARTITION_ID,
    }
    sorted_df = materialize(
        sources.orderBy(name.asc_nulls_last()).withColumns(position_cols)
    )
    weight_index = (col("part_start") + col("place")) % len(weights)
    weight = get(lit([float(weight) for weight in weights]), weight_index.cast("int"))
    ranked_df = sorted_df.join(broadcast(partition_offsets(sorted_df, lit(1))), "part")
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` word count, redistributing the excess from capped sources."""
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = scale * weight >= cap
        remaining = F.sum("source_size") * float(config.volume) - F.sum(
            cap * is_capped.cast("int")
        )
        next_scale = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(scale * weight, cap)).drop(
                "weight"
            )
        scale = next_scale


def _pivotal_sample(units: DataFrame, n_leaves: int, fan_in: int) -> DataFrame:
    """Tree-reduce each source to one unresolved document, then round that one independently."""
    resolved_dfs, level = [], 0
    is_unresolved = col("chance") > 0
    while True:
        level_df = materialize(_round_within_nodes(units, level))
        resolved_dfs.append(level_df.where(~is_unresolved))
        units = level_df.where(is_unresolved).withColumn(
            "node", expr(f"node DIV {fan_in}")
        )
        if fan_in**level >= n_leaves:
            break
        level += 1
    is_selected = _deterministic_uniform(col("lot"), level + 1) < col("chance")
    resolved_dfs.append(
        units.withColumn("copies", col("copies") + is_selected.cast("long"))
    )
    return reduce(DataFrame.unionByName, resolved_dfs)


def _round_within_nodes(units: DataFrame, level: int) -> DataFrame:
    """Round all but one inclusion probability in each tree node to 0 or 1.

    Documents are processed longest first, so the unresolved one tends to be short.
    """
    members = collect_list(struct("size", "lot", *units.drop("size", "lot").columns))
    nodes = units.groupBy("source", "node").agg(
        sort_array(members, asc=False).alias("members")
    )
    candidates = transform(
        "members",
        lambda unit, index: struct(
            index.alias("place"),
            unit.size.alias("size"),
            (unit.size * unit.chance).alias("mass"),
            _deterministic_uniform(unit.lot, level).alias("draw"),
        ),
    )
    sentinel = expr("struct(-1 AS place, 0L AS size, 0D AS mass, array(-1) AS taken)")
    initial = sentinel.cast(
        "STRUCT<place INT, size BIGINT, mass DOUBLE, taken ARRAY<INT>>"
    )
    result = aggregate(
        F.filter(candidates, lambda unit: unit.mass > 0), initial, _pivotal_step
    )
    index, state = col("place"), col("end")
    return (
        nodes.select("members", result.alias("end"))
        .select("end", posexplode("members").alias("place", "unit"))
        .select("end", "place", "unit.*")
        .withColumn(
            "copies", col("copies") + array_contains(state.taken, index).cast("long")
        )
        .withColumn(
            "chance", when(index == state.place, state.mass / state.size).otherwise(0.0)
        )
        .select(units.columns)
    )


def _pivotal_step(holder: Column, rival: Column) -> Column:
    """Transfer as much expected word count (``mass``) as possible from one document to the other.

    ``holder`` is the accumulator and ``rival`` is the next candidate. The direction is randomized
    to preserve both expected values. The document left with a fraction becomes the accumulator.
    """
    total = holder.mass + rival.mass
    max_mass = least(holder.size, total)
    min_mass = greatest(total - rival.size, lit(0.0))

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        selected = array_append(holder.taken, recipient.place)
        remainder = _candidate_struct(donor, total - recipient.size, selected)
        return when(total >= recipient.size, remainder).otherwise(
            _candidate_struct(recipient, total, holder.taken)
        )

    holder_is_recipient = rival.draw * (max_mass - min_mass) < holder.mass - min_mass
    return when(holder_is_recipient, transfer_mass(holder, rival)).otherwise(
        transfer_mass(rival, holder)
    )


def _candidate_struct(unit: Column, mass: Column, selected: Column) -> Column:
    fields = {"place": unit.place, "size": unit.size, "mass": mass, "taken": selected}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _deterministic_uniform(doc_hash: Column, level: int) -> Column:
    """Return a uniform value in [0, 1) determined by the document hash and tree level."""
    return shiftrightunsigned(xxhash64(doc_hash, lit(level)), 11) / float(1 << 53)
