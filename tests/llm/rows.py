"""Small documents for the tests; all texts are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9))) for _ in range(words))


def odd_documents(spark, extra: bool = True):
    """Nulls, empty and very long texts, copies, near copies, repeated rows and columns with clashing names."""
    passage = sentence(99, 60)
    texts = {
        0: None,
        1: "",
        2: " \t\n",
        3: sentence(1, 80),
        4: sentence(1, 80).replace(" ", "\n", 3),
        5: sentence(1, 80),
        6: sentence(2, 300) + " one more",
        7: sentence(2, 300),
        8: "Three Short Words",
        9: "three short words",
        10: sentence(3, 50) + passage + sentence(4, 50),
        11: passage + " end",
        12: "so so so " * 200,
        13: sentence(5, 12_000),
        14: "Ünïcode ΑΣ <|endoftext|> it's 3.14 x\x1fy, z.,",
    }
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in texts.items()]
    rows += [rows[8], rows[13 - 1]]  # repeated rows
    df = spark.createDataFrame(rows, DOCS)
    if extra:
        for name in ("fingerprint", "digest", "length", "position", "score", "key", "point", "size", "copies", "row", "slot"):
            df = df.selectExpr("*", f"'{name}' as {name}")
    return df


def texts_of(df) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]
