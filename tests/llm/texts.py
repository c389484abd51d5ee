"""Small test corpora. All words, insults and low-quality text are synthetic."""

import random
from itertools import product

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted held_out label row key scan profile ids piece start length offset sequence_id rank stripe "
    "fingerprint component candidates suspect owner hash shard batch code entries sha1 payload record original "
    "weight place digit block cost audit stretch conversation terms number twin lane"
).split()

INSULTS = ["grobnik", "zvarlop", "quixxog", "mürfzag"]
_SYLLABLES = "ba be ko la li mu na ne po ra ri sa se ta tu é".split()
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
][:1500]
_WEIGHTS = [1 / rank for rank in range(1, len(_WORDS) + 1)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two WORDS",
    "it's  two spaces,  and\x85 more 　\n\n  x  ",
    "naïve ÉCOLE straße İstanbul 日本語のテキスト。 😀👩‍👩‍👧 é",
    "nul\x00byte \x1c\x1f sep <|endoftext|> 12345 a1b2'll 've'd !!!'s",
    "x" * 3000,
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with `num_words` words in total."""
    words = rng.choices(_WORDS, _WEIGHTS, k=num_words)
    sentences = []
    while words:
        sentence = [words.pop() for _ in range(min(len(words), rng.randint(4, 16)))]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def inject_insults(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def make_low_quality_text(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    return rng.choice(
        [" >> ".join(words), "!!! ".join(words).upper(), " ".join(sorted(words * 4))]
    )


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with three partitions. IDs start at 0 unless `ids` is given."""
    ids, sources = ids or range(len(texts)), sources or ["site"] * len(texts)
    rows = [
        (n, text, None, source, text and len(text) or None)
        for n, text, source in zip(ids, texts, sources)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_labelled_corpus(size: int, seed: int = 0) -> list[tuple[str, int, int]]:
    """Generate `(text, quality, toxic)` tuples. About 20% are low quality, and about 20% of the rest are toxic."""
    rng, corpus = random.Random(seed), []
    for _ in range(size):
        text = generate_prose(rng, rng.randint(40, 200))
        draw = rng.random()
        if draw < 0.2:
            corpus.append((make_low_quality_text(rng, text), 0, 0))
        else:
            corpus.append(
                (inject_insults(rng, text), 1, 1) if draw < 0.36 else (text, 1, 0)
            )
    return corpus


def make_labelled_tables(spark, corpus):
    """Build documents and labels DataFrames from `generate_labelled_corpus` output, labelling only odd IDs."""
    labels = [
        (n, quality, toxic) for n, (_, quality, toxic) in enumerate(corpus) if n % 2
    ]
    return documents(spark, [text for text, _, _ in corpus]), make_df(
        spark, LABELS_SCHEMA, labels
    )
