import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import odd_documents, sentence, texts_of
from tripwright.llm import token_alignment
from tripwright.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_of_letter():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def both_sides(text):
    """(id, end in bytes) of each token on both sides, or nothing where a tokenizer changes the text."""
    own, pieces, letters = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_of_letter()
    own.encode_special_tokens = True
    a = own.encode(f" {text}", add_special_tokens=False)
    sides = [[(i, bytes(letters[c] for c in token)) for i, token in zip(a.ids, a.tokens)], []]
    for i in pieces.encode(text):
        name = pieces.id_to_piece(i)
        sides[1].append((i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("\u2581", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
        return [], []
    return [[(i, sum(len(t) for _, t in side[: n + 1])) for n, (i, _) in enumerate(side)] for side in sides]


def expected(texts):
    links, found = {}, []
    for doc_id, text in texts.items():
        a, b = both_sides(text)
        ends = sorted({e for _, e in a} & {e for _, e in b})
        links[doc_id] = [(i, j) for i, e in a for j, f in b if e == f]
        groups = ";".join("|".join(",".join(str(i) for i, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))
        found.append([doc_id, len(a), len(b), len(ends), len(links[doc_id]), hashlib.sha256(groups.encode()).hexdigest() if a else ""])
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    return sorted((*row[:5], sum(counts[p] == most[p[1]] for p in links[row[0]]), sum(counts[p] for p in links[row[0]]), row[5]) for row in found)


def short_texts(spark):
    texts = [sentence(i, 25) for i in range(40)] + ["a  b", "tab\there", "</s> <unk> <0x41> <|endoftext|>", "\u2581", "Größe 東京 \ufb01 🙂"]
    texts += [r.text[:400] if r.text else r.text for r in odd_documents(spark).collect()]
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, run int")


def test_equals_plain_counts_with_any_number_of_runs(spark, monkeypatch):
    docs = short_texts(spark)
    known = expected(texts_of(docs))
    assert sum(row[1] > 0 for row in known) > 45
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect())) == known
    monkeypatch.setattr(token_alignment, "RUN_DOCUMENTS", 2)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect())) == known


def test_long_text_and_no_rows(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r for r in align_tokens(docs, *FILES).collect()}
    assert len(found) == docs.count()
    assert found[49].n_links > 10_000 and found[56].n_a == found[49].n_a + 1
    assert align_tokens(docs.limit(0), *FILES).collect() == []
