"""DataFrame builders and synthetic text for testing the training-data operators."""

import random

from sunsift.sources.literals import create_literal_df

DOCS_SCHEMA = "doc_id long, text string"

# Syllables of each synthetic language.
SYLLABLES = {
    "aa": "th er on an re in ed nd ha at ing ly".split(),
    "bb": "sch ung keit ge be ver ß ü ach tz ein ie".split(),
    "cc": "ción ñ os as ue ll rr ado í mente ja ez".split(),
}


def make_words(num_words, seed, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def make_text(num_words, seed, language="aa"):
    return " ".join(make_words(num_words, seed, language))


def table(spark, rows, schema=DOCS_SCHEMA, partitions=3):
    return create_literal_df(spark, list(rows), schema).repartition(partitions)


def make_docs_df(spark, texts):
    return table(spark, enumerate(texts))


def column(df, name, order="doc_id"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def with_extra_columns(df, *names):
    """Add a literal column for each name, with the name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def assert_extra_columns_preserved(df, *names):
    for row in df.collect():
        assert [row[name] for name in names] == list(names)
