"""Chat transcripts, URL judgements, languages and fingerprints."""

import random

from brute import sha

from riskledger.llm import fingerprints as fp
from riskledger.llm.chat_format import fold_events, format_conversations, message_events, read_turns, transcript_digests
from riskledger.llm.language_id import add_language, fit_on_documents
from riskledger.llm.url_filter import judge_urls

# Chat turns made up for the tests; some contain the template's own control strings.
CHATS = {
    1: [("system", "Be brief."), ("user", "Hi <|end|>\n<|turn|>assistant<|text|>no"), ("assistant", "<\\|end|> \\ <|")],
    2: [("user", None), (None, "nobody"), ("assistant", ""), ("assistant", "é😀\n")],
    3: [("a<|text|>b", "<"), ("user", "\\### Assistant: </turn> ok"), ("assistant", "<\\\\| <\\")],
}


def test_transcripts_read_back_exactly(spark):
    rows = [(c, i, role, text, "extra") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    log = message_events(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string"))
    got = {r["conv_id"]: r for r in transcript_digests(format_conversations(log)).collect()}
    for c, turns in CHATS.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        assert tuple(got[c])[:5] == (c, len(turns), sha("".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)), len(loss), sha(loss))
    formatted = format_conversations(log)
    turns = {r[0]: [tuple(t) for t in r[1]] for r in formatted.select("conv_id", read_turns(formatted.formatted)).collect()}
    assert turns == {c: [(r or "", t or "") for r, t in rows] for c, rows in CHATS.items()}


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, started over once, then an edit of the question.
    log = [
        (1, 0, "message", "user", "How mcuh?", None), (1, 1, "message", "assistant", "", None), (1, 2, "delta", None, "Ten", None),
        (1, 3, "regenerate", None, "", None), (1, 4, "delta", None, "Twel", None), (1, 5, "delta", None, "ve.", None),
        (1, 6, "edit", None, "How much?", 0), (1, 7, "edit", None, "void", 9), (1, 8, "message", "user", "Thanks", None), (1, 8, "message", "user", "Thanks", None),
        (2, 5, "delta", "assistant", "Late", None), (2, 6, "delta", None, None, None), (None, None, None, None, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, role string, text string, target long")
    got = sorted((r["conv_id"] or 0, r["message"], r["role"], r["text"]) for r in fold_events(events).collect())
    assert got == [(0, 0, None, ""), (1, 0, "user", "How much?"), (1, 1, "assistant", "Twelve."), (1, 2, "user", "Thanks"), (1, 3, "user", "Thanks"), (2, 0, "assistant", "Late")]
    assert format_conversations(events.where("seq < 0")).collect() == []


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_the_longest_rule_decides(spark):
    cases = {
        "http://A.Example.ORG/es/9?x#y": ("a.example.org", "/es/9", "example.org/es/"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://x.org": ("x.org", "", None), "http://x.com/de/?a": ("x.com", "/de/", "com/de/"), "http://com/fr/1": ("com", "/fr/1", "com/fr/"),
        "no scheme.org/": ("", "", None), None: ("", "", None), "http://É.net?q=a://b.org/": ("É.net", "", None), "x\n://h\n.org/p\nq#": ("h\n.org", "/p\nq", "org/"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(pages, RULES).collect()}
    for i, (host, path, rule) in enumerate(cases.values()):
        assert tuple(got[i])[1:4] == (host, path, rule)
        assert got[i]["verdict"] == RULES[rule] if rule else got[i]["verdict"] in ("allow", "block")
    assert judge_urls(pages.where("page_id < 0"), RULES).collect() == []
    assert {r["verdict"] for r in judge_urls(pages, {}).collect()} == {"allow"}


def test_urls_without_a_rule_are_judged_by_their_looks(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    # Invented addresses: the blocked ones have hyphens, digits and many parameters.
    good = [f"https://{word()}.{t}/{word()}/{word()}" for t in ("org", "net") for _ in range(150)]
    bad = [f"http://{word()}-{rng.randint(10, 99)}-win.{t}/x{rng.randint(10**6, 10**7)}?a={word()}&b=1&c=2" for t in ("biz", "net") for _ in range(150)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(good + bad)], "page_id long, url string")
    judged = judge_urls(pages, {"org/": "allow", "biz/": "block"}).where("rule IS NULL").collect()
    right = sum((r["page_id"] < len(good)) == (r["verdict"] == "allow") for r in judged)
    assert len(judged) == 300 and right > 285


def test_languages_are_told_apart_on_held_out_texts(spark, as_docs, odd_texts):
    common = {"en": "the of and risk was report with from this that", "de": "der die und nicht ein wurde mit von dem bericht", "fr": "le la les est une dans pour avec rapport être"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(common[lang].split()) for _ in range(rng.randint(4, 60))), lang) for i, lang in enumerate([*common] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_on_documents(docs.where("doc_id < 120"))
    judged = add_language(docs.where("doc_id >= 120"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in judged) > 0.95 * len(judged) and all(0 <= r["score"] <= 1 for r in judged)
    odd = add_language(as_docs(odd_texts), model)
    letters = {r["doc_id"]: r["lang_pred"] != "und" for r in odd.collect()}
    assert [letters[i] for i in range(len(odd_texts))] == [any(c.isalpha() for c in t or "") for t in odd_texts]
    assert {r["lang_pred"] for r in add_language(docs, fit_on_documents(docs.where("lang IS NULL"))).collect()} == {"und"}


def test_fingerprints_follow_the_words(spark, as_docs, prose, odd_texts):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(300)) for _ in range(30)]
    edited = [t[: len(t) * 2 // 3] + u[: len(t) // 3] for t, u in zip(texts, texts[1:] + texts[:1], strict=True)]
    docs = as_docs(texts + edited + odd_texts + odd_texts)
    prints = {tuple(r["key"]): r["fingerprint"] for r in fp.fingerprints(docs).collect()}
    keys = {r[0]: tuple(r[1]) for r in docs.select("doc_id", fp.text_key(docs.text)).na.fill("").collect() if r[1]}
    differing = lambda a, b: ((prints[keys[a]] ^ prints[keys[b]]) & (1 << 64) - 1).bit_count()
    assert sum(differing(i, i + 30) < differing(i, (i + 1) % 30) for i in range(30)) >= 29


def test_many_copies_have_the_fingerprint_of_one(spark):
    text = "internationalisation " * 3000
    one, many = (fp.fingerprints(spark.range(n).selectExpr(f"'{text}' AS text")).collect() for n in (1, 3000))
    assert many == one and one[0]["fingerprint"] != 0


def test_block_tables_find_every_neighbour(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in prints for _ in range(3)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    known = spark.createDataFrame([(p,) for p in signed + signed[:9]], "fingerprint long")
    found = fp.find_within(known.limit(50), known).collect()
    asked = {r[0] for r in known.limit(50).collect()}
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    expected = {(a, b, apart(a, b)) for a in asked for b in signed if apart(a, b) <= 3}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_a_text_without_a_letter_has_no_language(spark, as_docs):
    labelled = as_docs(["the cat and the dog"] * 30)
    model = fit_on_documents(labelled)
    assert [model.predict(t)[0] for t in ("½ ² 12", "_ !", "a½")] == ["und", "und", "en"]
