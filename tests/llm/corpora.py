"""Small synthetic test corpora covering a wide range of edge cases."""

import random
from collections import Counter

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "rank",
    "variant",
    "row",
    "key",
    "bytes",
    "size",
    "copies",
    "kept",
    "node",
    "score",
    "draw",
    "odd.name",
)

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "ing", "ed", "st", "ly"],
    "bb": ["sch", "ung", "ei", "ü", "keit", "ver", "tz", "ß"],
    "cc": ["é", "eau", "oi", "que", "è", "ç", "elle", "aux"],
    "dd": ["ж", "ов", "ка", "ий", "ст", "ы", "не", "я"],
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_edge_case_documents(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    footer = "Subscribe To Our Newsletter"
    passage = generate_text(rng, 60)
    frequent_text = generate_text(rng, 300)
    texts = [
        "\n".join(generate_text(rng, rng.randint(1, 30), lang) for _ in range(4))
        for lang in list(SYLLABLES) * 10
    ]
    texts += [f"{text}\n{footer}" for text in texts[:8]]
    texts += [f" \t{footer.upper()}\r\n{footer}\nshort\nshort\n\n"]
    texts += ["ÉÉÉÉÉ ÉÉÉÉÉ", "ééééé ééééé", "ééééé éééé", "ééééé éééé"]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20, 'cc')}"
        for _ in range(6)
    ]
    texts += [
        texts[0],
        texts[0].replace(" ", "  "),
        texts[0].replace(" ", "\x0b"),
        texts[0].replace(" ", "\xa0"),
    ]
    texts += [frequent_text] * 30 + [
        f"{frequent_text} {generate_text(rng, 2)}" for _ in range(30)
    ]
    texts += [
        None,
        None,
        "",
        " \n\t ",
        "x",
        "two words",
        "12 34 !!",
        "a" * 300,
        "a" * 120,
        "😀 \x00 漢字 " * 12,
    ]
    long_text = generate_text(rng, 40_000)
    texts += [
        long_text,
        f"Quoted: {long_text[70_000:150_000]}",
        "it's <|endoftext|> here , 'tis  \n <|endoftext|>",
    ]
    ids = rng.sample(range(-50, 2000), len(texts))
    sources = ["web", "web", "Zoo", "é", "", None]
    rows = [
        (doc_id, text, rng.choice(["aa", None]), rng.choice(sources))
        for doc_id, text in zip(ids, texts)
    ]
    rows += [
        rows[3],
        rows[3],
        (rows[5][0], texts[6], None, None),
        (2**62, texts[1], "aa", "web"),
    ]
    rows += [
        (None, texts[2], None, None),
        (None, generate_text(rng, 30), None, "web"),
        (None, None, None, None),
    ]
    rng.shuffle(rows)
    return rows


def create_df(spark, rows: list[tuple], schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame with up to three partitions and extra columns that test for name collisions."""
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(rows, schema).selectExpr("*", *extra_columns).coalesce(3)
    )


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    return [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def components(num_nodes: int, has_edge) -> list[list[int]]:
    """Return the connected component of each node in ``range(num_nodes)``, including the node itself."""
    groups = [[node] for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if groups[a] is not groups[b] and has_edge(a, b):
                groups[a] += groups[b]
                for member in groups[b]:
                    groups[member] = groups[a]
    return groups
