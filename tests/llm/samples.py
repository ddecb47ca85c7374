"""Synthetic test documents generated from random syllables."""

import random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id bigint, text string"
CONFLICTING_COLUMN_NAMES = (
    """block bucket cell contaminated count cut document held_out host id item kept
    lang_pred length message n_hit n_tokens position repeat row score size spans start template tree
    words odd.name""".split()
)
SYLLABLES = {
    "aa": "ka lo mi nu ra te shi po".split(),
    "bb": "sch ung ber eit zü ach ör ten".split(),
    "cc": "eau oi ré que çon ai ille è".split(),
}
# Rows every operator must handle: nulls, blanks, duplicates, a shared ID, and a very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "Lone"),
    (9005, "lone"),
    (9006, "Ünï 😀 中文\x00 a b"),
    (9007, "twice the very same row, and long enough to fill a window of fifty bytes"),
    (9007, "twice the very same row, and long enough to fill a window of fifty bytes"),
    (9008, "one text under a shared id"),
    (9008, "and another one"),
    (None, "twice the very same row, and long enough to fill a window of fifty bytes"),
    (None, None),
    (-(2**62), "x" * 5_000),
    (2**62, "round and round " * 4_000),
]


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in extra_columns})


def prose(seed, n_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [f"é{rng.randrange(1000)}"]])
    return " ".join(words)


def build_corpus():
    """Build unrelated texts, shared passages, edit chains, a duplicate cluster and edge cases."""
    duplicate_text = prose("crowd", 90)
    boilerplate = prose("notice", 14, "cc")
    texts = [f"{prose(n, 10 + n)}\n{boilerplate} {prose(-n, 5)}" for n in range(40)]
    texts += [duplicate_text] * 20 + [
        apply_random_edits(duplicate_text, n, 1 + n % 3) for n in range(50)
    ]
    texts += [f"{prose(n + 0.5, 6)} {prose('passage', 30, 'bb')}" for n in range(10)]
    for chain_id in range(6):
        texts.append(prose(f"family {chain_id}", 40 + 150 * chain_id, "cc"))
        texts += [texts[-1].upper()]
        texts += [texts[-2]]
        for step in range(3):
            texts.append(apply_random_edits(texts[-1], step, 1 + 2 * chain_id))
    ids = random.Random(0).sample(range(5000), len(texts))
    return [*zip(ids, texts), *EDGE_CASE_ROWS]
