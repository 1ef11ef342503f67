"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

Doc = tuple[int | None, str | None]

EDGE_CASE_DOCS: list[Doc] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\r\n "),
    (9003, "?!"),
    (9004, "Été  ÉTÉ İstanbul ΟΔΟΣ 漢字 🐟\n\n<|endoftext|> # 12,5"),
    (9005, "delivered twice"),
    (9005, "delivered twice"),
    (9005, "same id but another text"),
    (None, "a text without an id"),
    (None, None),
    (-7, " ".join(f"w{i}" for i in range(40_000))),
]

# Names of temporary columns used inside the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "_document",
    "record",
    "node",
    "group",
    "fingerprint",
    "words",
    "lines",
    "removed",
    "boxed_id",
    "findings",
    "row",
    "position",
    "first",
    "count",
    "serial",
    "_slice",
    "n",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns set to their own names."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_preserved(rows: Sequence) -> None:
    """Assert that the extra columns added by :func:`documents` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[random_text(rng, 1)], [random_text(rng, 1), words[i]], []]
        )
    return " ".join(words)


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component, which includes the node itself."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node |= dict.fromkeys(
                component_by_node[b], component_by_node[a]
            )
    return component_by_node
