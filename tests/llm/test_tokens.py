"""Token counts, encoding and packing against the tokenizer libraries."""

import zlib

import numpy as np
import pytest
from brute import merge_by_rank, sha
from tokenizers import Tokenizer

from riskledger.llm import token_counts
from riskledger.llm.byte_bpe import PerfectHash, decode_ids, encode_texts, merge_bytes, read_ranks
from riskledger.llm.packing import pack_documents, packed_sequences, shortest_pack_first
from riskledger.llm.pretokens import SPLIT_PATTERN, split_pretokens, text_blocks


@pytest.fixture(scope="module")
def json_file(tokenizer_text):
    return tokenizer_text("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rank_file(tokenizer_text):
    return tokenizer_text("byte_bpe_50k.tiktoken")


@pytest.fixture()
def texts(prose, odd_texts):
    return [prose(300), prose(1500), prose(3) + "  \n\n x", "we'll 'tis 's ''s 123abc!?", *odd_texts, *odd_texts]


def library_ids(json_file, texts):
    encoded = Tokenizer.from_str(json_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in encoded]


def test_counts_equal_the_library(as_docs, json_file, texts):
    got = {r["doc_id"]: tuple(r)[1:] for r in token_counts.count_tokens(as_docs(texts), json_file, 500).collect()}
    expected = [(len((t or "").encode()), len(ids), len(ids) > 500) for t, ids in zip(texts, library_ids(json_file, texts), strict=True)]
    assert [got[i] for i in range(len(texts))] == expected


def test_counts_stay_right_when_the_memory_of_words_starts_afresh(json_file, texts, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counter = token_counts.TokenCounter(json_file, token_counts.whole_tokens(json_file))
    assert [counter.count(t or "") for t in texts] == [len(ids) for ids in library_ids(json_file, texts)]


def test_blocks_keep_the_pretokens_of_the_whole_text(prose):
    text = prose(2000)
    blocks = list(text_blocks(text, 100))
    assert len(blocks) > 20 and [p for b in blocks for p in split_pretokens(b)] == split_pretokens(text)


def test_encoding_equals_the_library_and_decodes_to_the_text(as_docs, rank_file, texts):
    import tiktoken

    tokens = read_ranks(rank_file)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    together = encode_texts(as_docs(texts), rank_file, decode=True).collect()
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(as_docs(texts), rank_file), rank_file).collect()}
    assert {r["doc_id"]: r for r in together} == got
    for i, t in enumerate(texts):
        assert got[i]["ids"] == library.encode_ordinary(t or "")
        assert bytes(got[i]["decoded"]) == (t or "").encode()


def test_heap_merges_equal_repeated_search(rank_file):
    ranks = {t: i for i, t in enumerate(read_ranks(rank_file))}
    for word in (b"", b"a", b"aaaaaaaaaaaaa", b" Unbekanntheiten", "éèàüß".encode(), b"\xff\x00\xff"):
        assert merge_bytes(word, ranks) == merge_by_rank(word, ranks)


def test_every_token_has_a_slot_of_its_own(rank_file):
    for tokens in (read_ranks(rank_file), [b"one"], []):
        table = PerfectHash(tokens)
        assert table.find(tokens) == list(range(len(tokens)))
        assert table.find([b"surely no token at all", b""]) == [-1, -1]


def check_packing(rows, ids, max_tokens):
    """Every id in exactly one piece, sequences gapless from 0 and never overfull."""
    covered, sequences = {}, {}
    for r in rows:
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], "<u4")
        assert len(piece) == r["length"] > 0 and zlib.crc32(piece.tobytes()) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
        covered.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces, whole in [*((covered[d], len(i)) for d, i in enumerate(ids)), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == whole if whole else at <= max_tokens
    assert sorted(sequences) == list(range(len(sequences)))


def test_packing_places_every_id_once(as_docs, json_file, texts):
    ids = [i + [0] for i in library_ids(json_file, texts)]
    for max_tokens in (1024, 100):
        packed = pack_documents(as_docs(texts), json_file, max_tokens, keep_ids=True)
        rows = packed.collect()
        check_packing(rows, ids, max_tokens)
        for r in packed_sequences(packed).collect():
            assert r["ids"] == [t for p in sorted((p for p in rows if p["sequence_id"] == r["sequence_id"]), key=lambda p: p["offset"]) for t in p["ids"]]
    assert pack_documents(as_docs(["x"]).where("doc_id < 0"), json_file).collect() == []


def test_very_long_white_space_is_encoded_like_any_text(as_docs, json_file, prose):
    # Made-up documents with runs of white space that are longer than most whole texts.
    texts = [" " * 1_200_000 + "x", "<|endoftext|>" + prose(50) + "\n\t " * 400_000 + "<|endoftext|> end", prose(20)]
    ids = library_ids(json_file, texts)
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(as_docs(texts), json_file).collect()}
    assert counts == {i: len(found) for i, found in enumerate(ids)}
    check_packing(pack_documents(as_docs(texts), json_file).collect(), [i + [0] for i in ids], 1024)


def test_packs_use_every_piece_and_leave_little_room():
    histogram = {length: 1 + 10_000_000 // length for length in range(1, 1025)}
    patterns = shortest_pack_first(histogram, 1024)
    used = {}
    for p in patterns:
        assert p.total == sum(length for length, _, _ in p.slots) <= 1024
        for length, _, _ in p.slots:
            used[length] = used.get(length, 0) + p.copies
    assert used == histogram and len(patterns) < 5000
    assert sum(p.total * p.copies for p in patterns) > 0.97 * 1024 * sum(p.copies for p in patterns)
