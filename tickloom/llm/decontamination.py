"""Finding and removing benchmark text in training documents, with built-in functions only.

The benchmark's word windows form a hash table that is broadcast. Every window of every document
probes it during the scan, and a hit counts once its words are found to be the same. Only the hits
are shuffled. Of a benchmark that is too large for that, a Bloom filter of the hashes is broadcast,
and only the windows that pass it are shuffled to be verified.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. An item with
fewer words than a window is one shorter window. A null or empty text has no words, so it neither
hits nor is hit. Every row is judged by its own text, whether its id is null, repeated or unique.
Items that share an id count as one item; an item with a null id hits but is not listed.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tickloom.functions.evaluation import evaluate_once, let
from tickloom.llm.rows import digest, repeat
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BYTES_PER_ENTRY, _BYTES_PER_SLOT = 96, 64
_BITS_PER_HASH = 4


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` has an ``item_id`` and a ``text``. The spans are the maximal runs of hit words,
    counted from 0 with the end left out. ``max_broadcast_bytes`` bounds the table or the filter
    that is broadcast, and never changes the result.
    """
    found = _find_matches(
        docs, benchmark, window, id_col, text_col, max_broadcast_bytes
    )
    report = repeat(materialize(found), "copies")
    return report.select(
        col("id").alias(id_col), "n_words", "n_hit", "item_ids", "spans"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """The input without its contaminated ``documents``, or with the hit ``spans`` cut out.

    A cut word takes the separators that follow it along. All other columns and all clean rows,
    repeats included, stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    found = _find_matches(
        docs, benchmark, window, id_col, text_col, max_broadcast_bytes
    )
    hit = materialize(found.where(col("n_hit") > 0).select("digest", "spans"))
    rows = docs.select(digest(id_col, text_col), struct("*").alias("row"))
    if remove == "documents":
        return rows.join(hit, "digest", "left_anti").select("row.*")
    text = col("row")[text_col]
    cut = when(col("spans").isNull(), text).otherwise(_remove_spans(text, col("spans")))
    cleaned = col("row").withField(text_col, cut).alias("row")
    return rows.join(hit, "digest", "left").select(cleaned).select("row.*")


def normalised_words(text: Column) -> Column:
    text = coalesce(text, lit(""))
    # lower() is much faster, but would also change letters beyond Z.
    lowered = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(f"[^{_SEPARATORS}]+"), 0)


def _window_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("length"))).alias(
        "window"
    )


def _window_hash() -> Column:
    return xxhash64("window").alias("hash")


def _build_window_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, dict[int, int]]:
    """Per ``hash``, a map from its ``windows`` to their items; and its bytes by window length."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", normalised_words(col("text")).alias("words"))
    windows = (
        items.where(F.size("words") > 0)
        .withColumn("length", least(F.size("words"), lit(window)))
        .withColumn("start", explode(sequence(lit(0), F.size("words") - col("length"))))
        .groupBy(_window_text(), "length")
        .agg(collect_set("item_id").alias("items"))
    )
    size = octet_length("window") + octet_length(to_json("items")) + 8 * F.size("items")
    table = materialize(
        windows.groupBy(_window_hash()).agg(
            map_from_entries(collect_list(struct("window", "items"))).alias("windows"),
            collect_set("length").alias("lengths"),
            F.sum(size + _BYTES_PER_ENTRY).alias("bytes"),
        )
    )
    by_length = table.select(explode("lengths").alias("length"), "bytes").groupBy(
        "length"
    )
    return table.select("hash", "windows"), dict(by_length.sum("bytes").collect())


def _join_window_index(
    probes: DataFrame, table: DataFrame, table_bytes: int, max_bytes: int
) -> DataFrame:
    """Add the ``windows`` with each probe's hash. Misses may go, but for a row's first probe."""
    if table_bytes <= max_bytes:
        return probes.join(broadcast(table), "hash", "left")
    sieved = mark_candidates(probes, table, max_bytes).where("is_candidate OR is_first")
    candidates = materialize(sieved.drop("is_candidate"))
    return join_lookup(
        candidates, table, ["hash"], spread_by=["digest", "start"], how="left"
    )


def mark_candidates(probes: DataFrame, known: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``is_candidate``: true for every ``hash`` that is known, and for few others.

    A hash sets some bits of one 64-bit slot. The slots are broadcast, and however many hashes are
    known, there are no more slots than fit into ``max_bytes``.
    """
    slot = pmod("hash", lit(max(max_bytes // _BYTES_PER_SLOT, 1))).alias("slot")
    places = (
        f"int(shiftright(hash, {58 - 6 * number}) & 63)"
        for number in range(_BITS_PER_HASH)
    )
    bits = expr(" | ".join(f"shiftleft(1L, {place})" for place in places))
    slots = known.groupBy(slot).agg(bit_or(bits).alias("set_bits"))
    is_candidate = (
        col("set_bits").bitwiseAND(bits).eqNullSafe(bits).alias("is_candidate")
    )
    found = probes.select("*", slot).join(broadcast(slots), "slot", "left")
    return found.select(*probes.columns, is_candidate)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    id_col: str,
    text_col: str,
    max_bytes: int,
) -> DataFrame:
    """What was found per distinct id and text, and how many ``copies`` of it there are."""
    table, sizes = _build_window_index(benchmark, window)
    lengths = sorted(sizes) or [1]
    words = normalised_words(col(text_col)).alias("words")
    doc = struct(col(id_col).alias("id"), digest(id_col, text_col), words)
    # A row's first probe is kept whether or not it hits, so that one scan reports clean rows too.
    is_first = (col("start") == 0) & (col("length") == lengths[0])
    end = least(col("start") + col("length"), col("n_words"))
    probes = (
        docs.select(evaluate_once(doc).alias("doc"))
        .select("doc.*", F.size("doc.words").alias("n_words"))
        .withColumn("start", explode(sequence(lit(0), greatest("n_words", lit(1)) - 1)))
        .withColumn("length", explode(lit(lengths)))
        .withColumns({"is_first": is_first, "end": end})
        .select("id", "digest", "n_words", "is_first", "start", "end", _window_text())
    )
    hits = (
        _join_window_index(
            probes.select("*", _window_hash()), table, sum(sizes.values()), max_bytes
        )
        .where(col("windows").isNotNull() | col("is_first"))
        .withColumn("items", try_element_at("windows", "window"))
    )
    verified = when(col("items").isNotNull(), sequence("start", col("end") - 1))
    found = hits.groupBy(
        "digest", "id", col("n_words").cast("long").alias("n_words")
    ).agg(
        count_if("is_first").alias("copies"),
        _sorted_union(verified).alias("hit"),
        _sorted_union(col("items")).alias("item_ids"),
    )
    hit = col("hit")
    return found.withColumns(
        {"n_hit": F.size(hit).cast("long"), "spans": _consecutive_runs(hit)}
    ).drop("hit")


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))


def _consecutive_runs(numbers: Column) -> Column:
    """The ``start`` and ``end`` of each run of consecutive values in a sorted array."""
    firsts = F.filter(numbers, lambda n, i: ~get(numbers, i - 1).eqNullSafe(n - 1))
    lasts = F.filter(numbers, lambda n, i: ~get(numbers, i + 1).eqNullSafe(n + 1))
    return zip_with(
        firsts, lasts, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def between_spans(pieces: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.size(pieces))
        return flatten(
            zip_with(starts, ends, lambda a, b: F.slice(pieces, a + 1, b - a))
        )

    pieces = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    lead = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    return concat(lead, array_join(let(pieces, between_spans), ""))
