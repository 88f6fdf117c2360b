"""Small made-up documents with odd rows, and plain versions of what operators compute."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, block string, rest int"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeghilmnorstu") for _ in range(draw.randrange(2, 8))) for _ in range(n))


def odd_documents(spark):
    """Nulls, empty and very long texts, copies, shared passages and columns with clashing names."""
    passage, long = sentence(1, 60), sentence(2, 30_000)
    texts = [
        None, "", " \n\t ", "word", passage, passage, f"{sentence(3, 40)} {passage}\n{sentence(4, 40)}", long, f"{long} end",
        "again " * 200, "again " * 90, "x" * 5000, "é" * 200 + passage, f"{passage} {passage}", sentence(5, 80), sentence(5, 80) + " more",
        "<|endoftext|> 日本語 🙂  two  spaces ", "Über straße \x1c 12½",
    ]
    return spark.createDataFrame([(i * 7, t, "en" if i % 2 else None, "b", None) for i, t in enumerate(texts)], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)
