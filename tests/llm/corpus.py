"""Small test corpora. All text is synthetic."""

import random
import re
import string

SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """
    row key node root group kept goes count score label leaf path epoch draw n_tokens n_words report clean_text
    rewritten payload content page start id a.b
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "pra", "ste", "tor", "vin", "zu"]
_FUNCTION_WORDS = ["the", "of", "and", "to", "with"]


def split_words(text, lower=True):
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed, n_words, syllables=_SYLLABLES, function_words=_FUNCTION_WORDS):
    """Generate a line of synthetic words mixed with function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(function_words)
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "Éa ÉA éa 😀 a b a\x00b a\x1cb  ",
    "1234 !?",
    "x" * 5_000,
    "x" * 4_999 + "y",
    "a a a a a a a a a a a a",
    "same line\nsame line\n\n\nsame line\r\nother | <b> #1\n",
    "\n".join(generate_text(seed, 40) for seed in range(1_000, 1_750)),
]

# Covers nulls in both columns, a very long text, extreme IDs, a duplicate row, and an ID with two texts.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=9_000),
    (None, generate_text("odd 1", 60)),
    (None, None),
    (-(2**62), generate_text("odd 2", 60)),
    (2**62 + 1, generate_text("odd 3", 60)),
    *[(9_100, generate_text("odd 4", 60))] * 2,
    (9_101, generate_text("odd 5", 60)),
    (9_101, generate_text("odd 6", 60)),
]


def table(spark, rows, schema=SCHEMA):
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])
