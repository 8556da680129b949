"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = "ba Ke lo mi nü pa ré si Ťo vu wa xe yo zu 漢 😀".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "solo",
    "É é\u00a0x\u2003y \x00 \x1c",
    "two words",
]


def create_df(spark, rows, schema="doc_id long, text string"):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


class TextGenerator:
    """Generates and mutates synthetic text, deterministically for a given seed."""

    def __init__(self, seed=0):
        self.chance = random.Random(seed)

    def word(self):
        return "".join(self.chance.choices(SYLLABLES, k=self.chance.randint(2, 4)))

    def prose(self, n_words):
        return " ".join(self.word() for _ in range(n_words))

    def edited(self, text, n_edits):
        words = text.split(" ")
        for index in self.chance.sample(range(len(words)), n_edits):
            words[index] = self.word()
        return " ".join(words)

    def numbered(self, texts):
        """Append the edge-case texts and return `(doc_id, text)` pairs with unique random IDs."""
        texts = [*texts, *EDGE_CASE_TEXTS]
        return list(
            zip(self.chance.sample(range(-50, 10 * len(texts)), len(texts)), texts)
        )


def make_overlapping_passages(seed, window_size):
    """Build documents from passages of a few shared sources, with lengths around `window_size`."""
    generator = TextGenerator(seed)
    rng = generator.chance
    sources = [generator.prose(4 * window_size).split() for _ in range(12)]

    def sample_passage():
        start = rng.randrange(3 * window_size)
        words = rng.choice(sources)[
            start : start + rng.randint(window_size - 2, 2 * window_size)
        ]
        return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)

    texts = [
        "".join(sample_passage() for _ in range(rng.randint(1, 3))) for _ in range(30)
    ]
    phrase = generator.prose(window_size)
    periodic = [
        " ".join(rng.choices("ab", [9, 1], k=4 * window_size)) for _ in range(4)
    ]
    self_repeats = [
        f"  {phrase} between {phrase}",
        "x " * window_size,
        "y " * (window_size + 1),
        generator.prose(500),
    ]
    return generator.numbered(texts + texts[:2] + periodic + self_repeats)


def make_skewed_anchor_corpus(window_size):
    """Repeat one phrase, shorter than a window, in enough contexts to make its anchor a hot key."""
    generator = TextGenerator(7)
    phrase = generator.prose(window_size - 2)
    fillers = [generator.word() for _ in range(40)]

    def sample_context():
        return " ".join(generator.chance.choices(fillers, k=4))

    return generator.numbered(
        f"{sample_context()} {phrase} {sample_context()}" for _ in range(1500)
    )
