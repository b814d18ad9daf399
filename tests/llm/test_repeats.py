"""Repeated passages, exact copies and near copies against brute force."""

from brute import components, groups, sha, simhash, without_repeats

from riskledger.llm.exact_copies import drop_exact_copies, group_exact_copies
from riskledger.llm.near_copies import drop_near_copies, group_near_copies, near_pairs
from riskledger.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def test_repeated_passages_equal_a_count_of_all_windows(as_docs, prose, odd_texts):
    shared, long = prose(60), prose(400)
    texts = [
        prose(80) + shared + prose(30), shared + prose(50), prose(9) + shared[7:-11], shared[:250] + "é" + shared[250:],
        long, long, long[:900] + "!" + long[901:], prose(20) + long[100:700] + prose(20) + long[100:700],
        "ab" * 300, "ba" * 220, *odd_texts, *odd_texts,
    ]
    for length in (64, 200, 400):
        got = {r[0]: tuple(r[1:5]) for r in remove_repeated_passages(as_docs(texts), length).collect()}
        assert [got[i] for i in range(len(texts))] == without_repeats(texts, length)


def test_texts_without_repeated_passages_keep_columns_and_whole_characters(as_docs, prose):
    shared = "ü" * 5 + prose(90)
    docs = as_docs([prose(30) + shared, shared + prose(30), None, "short"])
    left = without_repeated_passages(docs, 100)
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert texts[2] is None and texts[3] == "short" and shared[10:300] not in texts[0] + texts[1]


def test_no_documents_give_no_rows(as_docs):
    empty = as_docs(["x"]).where("doc_id < 0")
    for job in (remove_repeated_passages, without_repeated_passages, group_exact_copies, drop_exact_copies, group_near_copies, drop_near_copies):
        assert job(empty).collect() == []


def test_exact_copies_differ_in_white_space_at_most(as_docs, prose, odd_texts):
    long = prose(3000)
    texts = [long, long.replace(" ", "\t \n"), long + ".", long[:-1], prose(5), *odd_texts, *odd_texts, "a b", "a\x0bb", "a b", "a  b"]
    got = {r["doc_id"]: r for r in group_exact_copies(as_docs(texts)).collect()}
    plain = ["".join(" " if c in "\t\n\v\f\r" else c for c in t or "") for t in texts]
    for i, t in enumerate(plain):
        while "  " in t:
            t = t.replace("  ", " ")
        plain[i] = t
    for key, members in groups(plain).items():
        for i in members:
            assert tuple(got[i]) == (i, members[0], len(members), i == members[0], sha(key))


def test_one_row_of_repeated_rows_stays(as_docs, prose):
    text = prose(40)
    docs = as_docs([text, text, text, "other", "other", None, ""], ids=[4, 4, 5, None, None, 7, 6])
    assert sorted(r["keep_id"] or -1 for r in group_exact_copies(docs).where("kept").collect()) == [-1, 4, 6]
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in left.collect()) == [-1, 4, 6]


def test_near_copies_are_the_components_of_close_fingerprints(as_docs, prose, odd_texts):
    base = prose(600)
    texts = [base, *(base + " " + prose(k) for k in range(1, 12)), prose(50), prose(50), *odd_texts, "Two words", "two\tWORDS"]
    prints = [simhash(t) for t in texts]
    least = components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r[0]: (r[1], r[2]) for r in group_near_copies(as_docs(texts)).collect()}
    assert got == {i: (f"{p:016x}", least[i]) for i, p in enumerate(prints)}
    left = {r["doc_id"] for r in drop_near_copies(as_docs(texts)).collect()}
    assert left == set(least.values())


def test_one_row_of_each_near_copy_group_stays_whatever_the_ids(as_docs, prose):
    clean = {prose(60): None, prose(70): None, prose(80): 3, prose(90): 5}
    texts, ids, expected = [*clean], [*clean.values()], [*clean.values()]
    for group in ([None, 7, None], [None, None, None], [3, 5, 3]):
        base = prose(300)
        texts += [base, base.replace(" ", "  "), base + " "]  # different texts of equal words
        ids += group
        expected.append(min((i for i in group if i), default=None))
    left = drop_near_copies(as_docs(texts, ids=ids))
    assert left.columns == as_docs(texts).columns
    rows = left.collect()
    assert {r["text"]: r["doc_id"] for r in rows if r["text"] in clean} == clean
    assert sorted(r["doc_id"] or 0 for r in rows) == sorted(i or 0 for i in expected)


def test_the_byte_index_finds_every_close_pair(spark):
    import random

    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints for _ in range(3)]
    signed = [p - (1 << 64) if p >> 63 else p for p in {*prints, 0}]
    found = near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
