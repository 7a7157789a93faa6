"""Small synthetic test corpora and reference implementations of several operators."""

import os
import random
import re
from itertools import combinations

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(rng: random.Random, n: int, syllables=_SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(rng: random.Random, n: int, syllables=_SYLLABLES) -> str:
    return " ".join(random_words(rng, n, syllables))


def documents(spark, texts, clashing=()):
    """Build a three-partition DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs.

    ``clashing`` lists extra columns to add for testing column name collisions.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    schema = ", ".join([DOCS_SCHEMA, *(f"{name} string" for name in clashing)])
    return make_df(spark, [(*row, *clashing) for row in rows], schema).repartition(3)


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def brute_force_components(nodes, is_linked) -> dict:
    """Map each node to the smallest node in its connected component, testing every pair with ``is_linked``."""
    roots = {node: node for node in nodes}
    for a, b in combinations(roots, 2):
        if roots[a] != roots[b] and is_linked(a, b):
            low, high = sorted((roots[a], roots[b]))
            roots.update({node: low for node, root in roots.items() if root == high})
    return roots
