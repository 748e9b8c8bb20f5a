"""Synthetic test data and pure-Python reference implementations."""

import random
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests import market

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
CONFLICTING_COLUMNS = (
    "id row digest copies copy node root size words start end hash part shard depth score spans"
    " sections n_bytes n_tokens cell kept component_id quality vector links tokens pack"
).split()

_SYLLABLES = "ka to mi ren sol va ne lu dor pe ski ba qué ñu ße".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce no long common substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def edge_case_documents() -> list[tuple]:
    """Return rows with null, blank, non-ASCII and long texts, null ids, and duplicate ids and rows."""
    return [
        (900, None, "web"),
        (901, "", None),
        (902, " \t\n", "web"),
        (903, "Ünï ÇÖDÉ 𝔘 😀 x\x00y\x1fz", None),
        (904, generate_text(904, 30_000), "books"),
        (None, generate_text(905, 40), "web"),
        (None, generate_text(906, 40), "web"),
        (907, generate_text(907, 40), "books"),
        (907, generate_text(908, 40), "books"),
        (909, generate_text(909, 40), "web"),
        (909, generate_text(909, 40), "web"),
    ]


def create_partitioned_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return market.create_df(spark, schema, rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def row_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the lowest node index in its connected component."""
    roots: dict[int, int] = {}
    for root in range(num_nodes):
        stack = [] if root in roots else [roots.setdefault(root, root)]
        while stack:
            node = stack.pop()
            neighbours = [
                i for i in range(num_nodes) if i not in roots and has_edge(node, i)
            ]
            roots.update(dict.fromkeys(neighbours, root))
            stack += neighbours
    return [roots[node] for node in range(num_nodes)]


def min_ids_by_group(
    ids: Sequence[int | None], groups: Sequence[int]
) -> list[int | None]:
    """Return the minimum non-null id in each item's group, or None if there is none."""
    id_groups = sorted(
        ((i, group) for i, group in zip(ids, groups) if i is not None), reverse=True
    )
    min_ids = {group: i for i, group in id_groups}
    return [min_ids.get(group) for group in groups]
