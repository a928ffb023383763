"""Token encoding and alignment against the tokenizers' own libraries, on texts made up for these tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tally.llm import byte_bpe
from tally.llm.byte_bpe import Encoder, decode_ids, encode_texts, read_ranks
from tally.llm.token_alignment import align_tokens, link_counts, score_links

TEXTS = [
    None, "", " ", "a", "Don't stop, it's 12.5 km!", "  two  spaces \n\n\n x", "żółć 東京 🙂 é é   x", "<|endoftext|> </s> <0x41> ▁low",
    "Don't stop, it's 12.5 km!", "tail \t ", "x\u001cy\u0085z", "a" * 3_000, "word " * 30_000, "first" + " " * 5_000 + "second" + "\n" * 4_000,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain(files):
    found = tokenizers.Tokenizer.from_file(files[1])
    found.encode_special_tokens = True
    return lambda text: found.encode(text, add_special_tokens=False).ids


def test_both_vocabulary_files_give_the_same_ranks(files):
    assert read_ranks(files[0]) == read_ranks(files[1])


def test_texts_are_encoded_and_decoded(spark, files, plain):
    ranks = read_ranks(files[0])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = decode_ids(encode_texts(docs, ranks), ranks).collect()
    assert [r.ids for r in got] == [plain(t or "") for t in TEXTS]
    assert [bytes(r.decoded) for r in got] == [(t or "").encode() for t in TEXTS]
    assert encode_texts(docs.where("false"), ranks).count() == 0
    odd = spark.createDataFrame([(None,), ([],), ([64, None, 99_999_999, 65],)], "ids array<int>")
    assert [r.decoded for r in decode_ids(odd, ranks).collect()] == [None, b"", b"ab"]


def test_cuts_change_no_id(files, plain, monkeypatch):
    """Random texts, cut as often as possible."""
    monkeypatch.setattr(byte_bpe, "CHUNK", 3)
    monkeypatch.setattr(byte_bpe, "LONG_RUN", 2)
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE", byte_bpe.re.compile(f"[{byte_bpe._SPACE}]{{2,}}"))
    encoder, rng = Encoder(read_ranks(files[0])), np.random.default_rng(0)
    for _ in range(2_000):
        text = "".join(rng.choice(list("ab's1.  \n\t é"), rng.integers(1, 30)))
        assert encoder.encode(text).tolist() == plain(text), repr(text)


def test_very_long_white_space(files):
    encoder = Encoder(read_ranks(files[0]))
    ids = encoder.encode("a" + "\n" * 2_000_000 + "b")
    assert sum(len(encoder.encoding.decode_single_token_bytes(i)) for i in ids.tolist()) == 2_000_002


def spans(tokens):
    ends = np.cumsum([0, *(len(b) for _, b in tokens)]).tolist()
    return [(i, s, e) for (i, _), s, e in zip(tokens, ends, ends[1:], strict=False)]


def test_alignment_equals_brute_force(spark, files, plain):
    token = {i: b for b, i in read_ranks(files[1]).items()}
    model = sentencepiece.SentencePieceProcessor(model_file=files[2])
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    rng = np.random.default_rng(1)
    texts = [t for t in TEXTS if len(t or "") < 4_000] + ["".join(rng.choice(list("abcdefé  \n.T"), 80)) for _ in range(60)]
    want, held = [], Counter()
    for text in texts:
        a, b = [(i, token[i]) for i in plain(f" {text}")], [(i, piece(i)) for i in model.encode(text or "")]
        if not text or b"".join(x for _, x in b) != f" {text}".encode():
            want.append((0, 0, "", []))
            continue
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        want.append((len(a), len(b), ";".join(groups), links))
        held.update(set(links))
    assert sum(w[0] == 0 for w in want) >= 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"same": F.lit("x"), "n_a": F.lit("x")})
    aligned = align_tokens(docs, files[1], files[2])
    same, others = link_counts(aligned)
    got = Counter({(r.a, r.b): r.n for r in others.collect()})
    assert got == {p: held[p] for p in got} and sum(r.n for r in same.collect()) + got.total() == held.total()
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    scored = {r.doc_id: r for r in score_links(aligned).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(want):
        r = scored[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links, r.n_groups) == (n_a, n_b, groups, len(links), len(groups.split(";")) if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))
    assert score_links(align_tokens(docs.where("false"), files[1], files[2])).count() == 0
