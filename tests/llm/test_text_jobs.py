"""Text preparation against brute-force versions on small made-up texts with odd rows."""

from __future__ import annotations

import functools
import hashlib
import math
import operator
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedcast.llm.backoff_model import _total, log_probabilities
from bedcast.llm.chat_repair import repair
from bedcast.llm.decontaminate import contaminated
from bedcast.llm.fingerprints import FAMILIES, SUBSETS, edit_robustness
from bedcast.llm.jaccard_join import near_duplicates
from bedcast.llm.line_templates import drop_recurring_lines
from bedcast.llm.packing import pack
from bedcast.llm.quality import quality_scores
from bedcast.llm.repeated_passages import remove_repeated_passages
from bedcast.llm.url_rules import GlobAutomaton, judge_pages

SCHEMA = "doc_id long, text string, block string, label double, node int"


def words(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, edited copies, shared passages, empty, null and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = write(80)
    rows = [write(rng.randint(5, 120)) for _ in range(30)] + [base] * 4
    for edits in (1, 2, 3, 5, 8, 12):
        edited = base.split()
        for at in rng.sample(range(80), edits):
            edited[at] = "Edited"
        rows.append(" ".join(edited))
    rows += [write(9) + "\n" + base[40:230] + "\n" + write(12) for _ in range(4)]
    rows += ["", None, "   \n", "one two", "One  TWO", "a", "\t", "a b c d e", write(9000), "x" * 3000, "x" * 2000, "a<|endoftext|> b"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "b", 1.0, 2) for i, t in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_like_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(sets) - 5


def test_unequally_extended_versions_are_linked(spark):
    """Made-up pairs of a text with a short and a long addition, whose passages other documents also have."""
    write = lambda name, n: [f"{name}{i}" for i in range(n)]
    common, rows, sets = write("common", 40), [], {}
    for pair in range(8):
        text = write(f"t{pair}-", 104)
        for own in (text + write(f"short{pair}-", 8), text + write(f"long{pair}-", 25),
                    common + text[:12], text[8:] + write(f"other{pair}-", 200), text[8:] + write(f"more{pair}-", 200)):
            sets[len(rows)] = {tuple(own[k:k + 5]) for k in range(len(own) - 4)}
            rows.append((len(rows), " ".join(own)))
    first = {b: min(a for a in sets if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])) for b in sets}
    assert sum(a != b for a, b in first.items()) == 8
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == first


def test_repeated_passages_like_a_scan(docs, texts):
    seen: dict[bytes, int] = {}
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    removed = 0
    for i, text in texts.items():
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if seen.get(s, i) < i:
                gone[k:k + 50] = b"\1" * 50
        for s in strings:
            seen.setdefault(s, i)
        assert bytes(got[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g), i
        assert len(got[i]["removed"]) == len(re.findall(b"\1+", bytes(gone)))
        removed += sum(gone)
    assert removed > 1000


def test_probabilities_count_all_training_words(docs, texts):
    learn = F.col("doc_id") % 4 != 1
    counts = Counter(w for i, t in texts.items() if i % 4 != 1 for w in [*words(t), None])
    n, v = sum(counts.values()), len(counts)
    rows = log_probabilities(docs, learn).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = [*words(texts[r["doc_id"]]), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
        assert r["score"] <= 0
    held = [r for r in rows if r["doc_id"] % 4 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert {r["score"] for r in log_probabilities(docs, F.lit(False)).collect()} == {0.0}


def test_counts_of_very_frequent_words_are_exact():
    totals = _total(np.array([5, 7, 5], np.uint64), np.array([3_000_000_000, 1, 3_000_000_000], np.uint64))
    assert [int(n) % 2 ** 63 for n in totals] == [6_000_000_000, 1, 6_000_000_000]
    assert sorted(int(n) >> 63 for n in totals) == [0, 1, 1]


def test_fingerprints_survive_edits(docs, texts):
    rows = {r["doc_id"]: r for r in edit_robustness(docs).collect()}
    order = sorted(texts, reverse=True)
    for place, i in enumerate(order):
        text, after = texts[i] or "", texts[order[(place + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= rows[i]["near_next"] <= 1
    assert rows[30]["fingerprint"] == rows[31]["fingerprint"] != rows[0]["fingerprint"]
    assert rows[31]["near_next"] == 1
    long = [rows[i] for i in range(30) if rows[i]["n_chars"] > 150]
    assert np.mean([r["near_edited"] - r["near_next"] for r in long]) > 0.2


def plain_fingerprint(terms: set[int]) -> list[int]:
    """Hash of all terms, and for each family of those in the smallest subset that has any."""
    def chain(*values: bytes) -> int:
        found = 42
        for value in values:
            found = xxhash.xxh64_intdigest(value, found)
        return found

    def long(x: int) -> bytes:
        return (x & (1 << 64) - 1).to_bytes(8, "little")

    def together(own: list[int]) -> int:
        return functools.reduce(operator.xor, (chain(long(t)) for t in own))

    hashes = [together(list(terms))]
    for family in range(FAMILIES):
        # 4096 divides 2 ** 64, so the remainder is the same for signed and unsigned hashes.
        place = {t: chain(long(t), family.to_bytes(4, "little")) % 4096 for t in terms}
        subsets = [(n, [t for t in terms if place[t] < size]) for n, size in enumerate(SUBSETS)]
        full = [(n, own) for n, own in subsets if own]
        hashes.append(chain(full[-1][0].to_bytes(4, "little"), long(together(full[-1][1]))) if full else hashes[0])
    return hashes


def test_fingerprints_hash_whole_term_sets(docs, texts):
    def terms(text: str) -> set[int]:
        found = {xxhash.xxh64_intdigest(word.encode(), 42) for word in re.split(r"\s+", text.lower())}
        return {x - (1 << 64) if x >> 63 else x for x in found}

    # Java's pattern keeps no empty words at the end only if asked to; made-up texts here have none elsewhere.
    plain = {i: terms(text) for i, text in texts.items() if text and text == text.strip() and text.isprintable()}
    often = Counter(term for text in texts.values() for term in terms(text or ""))
    chosen = {term for term, n in often.items() if 0.002 * len(texts) <= n <= 0.2 * len(texts)}
    rows = {r["doc_id"]: r["fingerprint"] for r in edit_robustness(docs).collect()}
    compared = 0
    for i, found in plain.items():
        if found & chosen:
            assert rows[i] == "".join(f"{h & 0xFFFFFFFF:08x}" for h in plain_fingerprint(found & chosen))
            compared += 1
    assert compared > 30


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = sorted(pack(docs, path, length=256).collect(), key=lambda r: (r["doc_id"], r["start"]))
    ids: dict[int, list[int]] = {}
    for r in pieces:
        own = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(own)
        own.extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    filled = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces)
    at = 0
    for sequence, offset, length in filled:
        assert sequence * 256 + offset == at and offset + length <= 256
        at += length


def test_other_tokenizers_are_packed_too(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    row = pack(spark.createDataFrame([(1, "Hello world")], "doc_id long, text string"), path).first()
    ids = Tokenizer.from_file(path).encode("Hello world", add_special_tokens=False).ids
    assert np.frombuffer(row["ids"], "<u4").tolist() == [*ids, 1]


def test_quality_learns_from_statistics(spark):
    """Made-up junk in capitals against made-up prose; a quarter of the labels is held out."""
    rng = random.Random(3)
    def line(i):
        text = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60)))
        return (i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0))
    rows = spark.createDataFrame([line(i) for i in range(400)] + [(None, None, None)], "doc_id long, text string, quality int")
    got = quality_scores(rows.drop("quality"), rows, F.col("doc_id") % 4 != 2)
    held = got.join(rows, "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in held]) > 0.95
    assert got.count() == 401
    assert {r["score"] for r in quality_scores(rows.drop("quality"), rows.limit(0)).collect()} == {1.0}


QUESTION = "In the morning Anna bought 31 pounds of apples and gave 9 to her brother Tom, how many are left for Anna?"


def test_questions_with_other_names_and_numbers_are_found(spark):
    items = spark.createDataFrame([(7, QUESTION), (8, "too short"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Before. " + QUESTION + " After."),
        (2, QUESTION.replace("Anna", "Maria Lopez").replace("31 pounds", "12 kg").replace("9", "5")),
        (3, QUESTION.replace("Anna?", "Pedro?")), (4, "In the morning there were apples."), (5, None), (6, ""), (1, QUESTION),
    ], "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["verbatim"] for r in contaminated(docs, items).collect()}
    assert got == {(1, 7): True, (2, 7): False}


def leaked(spark, question: str, text: str) -> bool:
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return contaminated(spark.createDataFrame([(1, text)], "doc_id long, text string"), items).count() == 1


def test_coinciding_numbers_do_not_hide_a_question(spark):
    assert leaked(spark, QUESTION, QUESTION.replace("31", "9").replace("Anna", "Maria"))


def test_questions_whose_sentences_begin_with_names_are_found(spark):
    question = ("Betty has 12 apples in a basket. Betty gives 5 apples to a friend. "
                "Betty buys 7 pears at the market. Betty eats 2 pears on the way.")
    assert leaked(spark, question, question.replace("Betty", "Carla").replace("12", "15"))


def test_an_added_word_does_not_hide_a_question(spark):
    question = ("a farmer sells fresh eggs from seven hens and two ducks every morning at the market and keeps what is "
                "left for the long winter months when hardly any of them lay")
    assert leaked(spark, question, question.replace("market and", "market early and"))


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(8))
    copy = "\n".join(line() for _ in range(4))
    rows = [(i, f"{line()}\nPage views so far: {i} in total\n{line()}") for i in range(20)]
    rows += [(100 + i, copy) for i in range(15)] + [(200, None), (201, ""), (None, "Page views so far: 7 in total")]
    got = drop_recurring_lines(spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_lines int"))
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    found = {r["doc_id"]: r for r in got.collect()}
    for i, text in rows:
        want = text and "\n".join(x for x in text.split("\n") if "Page views" not in x)
        assert found[i]["text"] == want, i
    assert (found[0]["n_lines"], found[0]["n_dropped"], found[200]["n_lines"], found[100]["n_dropped"]) == (3, 1, 0, 0)


def dropped_lines(spark, texts: list[str]) -> list[set[str]]:
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [set(texts[r["doc_id"]].split("\n")) - set(r["text"].split("\n")) for r in sorted(got)]


def made_up_line(rng: random.Random, n: int = 9) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_each_recurring_line_of_a_leaf_has_its_own_template(spark):
    rng = random.Random(1)
    fixed = ["All rights are reserved by the owner", "All rights are void after the sale"]
    texts = [f"{made_up_line(rng)}\n{fixed[i % 2]}\n{made_up_line(rng)}" for i in range(40)]
    texts += [f"{made_up_line(rng)}\nAll rights are {made_up_line(rng, 4)}\n{made_up_line(rng)}" for _ in range(90)]
    assert dropped_lines(spark, texts) == [{fixed[i % 2]} for i in range(40)] + [set()] * 90


def test_very_long_lines_and_many_copies(spark):
    # Made-up texts: one line of 6,000 words with a changing field, and a page of which there are 3,000 copies.
    rng = random.Random(6)
    long = made_up_line(rng, 6000)
    texts = [f"{made_up_line(rng)}\n{long} {i} times\n" + "\n".join(made_up_line(rng, 7000) for _ in range(2))
             for i in range(12)]
    footer = "Seen by 5 people today"
    page = f"{made_up_line(rng)}\n{footer}\n{made_up_line(rng)}"
    pages = [f"{made_up_line(rng)}\n{footer}\n{made_up_line(rng)}" for _ in range(12)]
    rows = texts + pages + [page] * 3000 + [None] * 500
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(rows)))
    for r in got:
        want = rows[r.doc_id] and "\n".join(x for x in rows[r.doc_id].split("\n") if x != footer and not x.startswith(long))
        assert r.text == want, r.doc_id


def test_shared_headers_of_many_lines_go_and_edited_copies_stay(spark):
    rng = random.Random(2)
    header = [made_up_line(rng, 5) for _ in range(4)]
    texts = ["\n".join([*header[:2], "", *header[2:], "", *(made_up_line(rng) for _ in range(5))]) for _ in range(20)]
    copy = [made_up_line(rng) for _ in range(8)]
    texts += ["\n".join([*copy[:i % 8], made_up_line(rng), *copy[i % 8 + 1:]]) for i in range(20)]
    assert dropped_lines(spark, texts) == [set(header)] * 20 + [set()] * 20


def test_short_lines_and_lines_without_spaces_go_too(spark):
    rng = random.Random(4)
    short = {"Read more", "Login", "版权所有，未经许可不得转载。"}
    texts = ["\n".join([made_up_line(rng), *short, made_up_line(rng), made_up_line(rng)]) for _ in range(20)]
    assert dropped_lines(spark, texts) == [short] * 20


def cheapest(roles: list[int]) -> float:
    """Least cost over all ways to repair, found by trying them."""
    from bedcast.llm.chat_repair import COSTS, INSERT, WAYS
    best = {-1: 0.0}
    for role in roles:
        best = {b: min(c + COSTS[role, a + 1, b + 1] for a, c in best.items()) for b in (0, 1, 2)}
    return min(c + INSERT * len(WAYS[s, 2]) for s, c in best.items())


def test_conversations_become_legal_at_least_cost(spark):
    """Made-up turns, some of them out of order; one conversation spans several stretches."""
    from bedcast.llm.chat_repair import ALIASES, INSERT, MERGE, ROLES, _relabel
    rng = random.Random(2)
    turns = [(c, t, rng.choice([*ROLES, "Human ", "gpt", None]), f"{c}-{t}") for c in range(40) for t in range(rng.randint(1, 7))]
    turns += [(99, t, rng.choice(ROLES), str(t)) for t in range(2500)] + [(None, None, "user", None)]
    rows = repair(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    by: dict = {}
    for r in sorted(rows, key=lambda r: (r["conv_id"] or -1, r["stretch"], r["place"])):
        by.setdefault(r["conv_id"], []).append(r)
    number = lambda role: ({r: i for i, r in enumerate(ROLES)} | {a: ROLES.index(b) for a, b in ALIASES.items()}).get(
        (role or "").strip().lower(), 3)
    for conv, out in by.items():
        whole = "".join(r["rendered"] for r in out)
        assert re.fullmatch(r"(S)?(UA)+", "".join(m[0].upper() for m in re.findall(r"<\|im_start\|>(\w+)", whole)))
        assert whole.count("<|im_start|>") == whole.count("<|im_end|>")
        given = [r for r in out if r["action"] != "insert"]
        assert [r["text"] for r in given] == [t[3] or "" for t in turns if t[0] == conv]
        cost = sum(INSERT if r["action"] == "insert" else MERGE * (r["action"] == "merge")
                   + _relabel(number(r["given_role"]), ROLES.index(r["role"])) for r in out)
        assert cost == pytest.approx(cheapest([number(t[2]) for t in turns if t[0] == conv]))


def test_globs_like_regular_expressions():
    rng = random.Random(4)
    globs = ["".join(rng.choices(["a", "b", "/", ".", "*", "**"], k=rng.randint(1, 12))) for _ in range(60)]
    texts = ["".join(rng.choices("ab/.", k=rng.randint(0, 9))) for _ in range(300)] + ["", "é/a"]
    found = GlobAutomaton(globs).match(texts)
    for k, glob in enumerate(globs):
        parts = re.split(r"(\*+)", glob)
        pattern = re.compile("".join("" if not p else re.escape(p) if p[0] != "*" else "[^/]*" if p == "*" else ".*"
                                     for p in parts), re.S)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, k].tolist(), glob


def test_longest_rule_judges_a_page(spark):
    urls = {1: "https://a.Example.NET/en/1?x=/de/", 2: "http://example.net", 3: "http://x.net/", 4: "ftp://b.org/fr/#net/",
            5: "http://b.org/a.exe", 6: None, 7: "no address", 8: "http://a.org/x.net/", 9: "http://notexample.com/de/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r[0]: tuple(r)[1:] for r in judge_pages(pages, ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]).collect()}
    assert got == {1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "", None, "allow"),
                   3: ("x.net", "/", "net/", "block"), 4: ("b.org", "/fr/", "org/fr/", "allow"),
                   5: ("b.org", "/a.exe", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("a.org", "/x.net/", None, "allow"), 9: ("notexample.com", "/de/", None, "allow")}


def test_odd_ids_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)],
                                "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None)], "doc_id long, quality int")
    chats = odd.selectExpr("doc_id as conv_id", "doc_id as turn", "text as role", "text")
    for rows, n in ((odd, 4), (odd.limit(0), 0)):
        for job in (near_duplicates, remove_repeated_passages, lambda d: log_probabilities(d, F.lit(True)),
                    edit_robustness, drop_recurring_lines, lambda d: quality_scores(d, labels), lambda d: pack(d, path)):
            assert job(rows).count() == n, job
        assert contaminated(rows, items).count() == contaminated(rows, items.limit(0)).count() == 0
        assert judge_pages(rows.selectExpr("doc_id as page_id", "text as url"), [], ["net/"]).count() == n
        assert (repair(chats.limit(n)).count() > 0) == (n > 0)
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicates(odd).collect()}
    assert groups == {(1, 1), (None, 1), (None, None)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    # Made-up questions and texts.
    items = [(1, "Who wrote Hamlet?"), (2, "What is photosynthesis?"), (3, "?!"), (4, None), (5, "Ann-Marie Smith Jones")]
    found = {1: "He asked: who wrote Hamlet? Nobody knew.", 2: "Who wrote Faust? What is gravity?", 3: "what is photosynthesis",
             4: "Who then wrote Hamlet", 5: "", 6: None, 7: "We met Ann Marie Smith-Jones today.", 8: "We met Eve Miller today."}
    got = contaminated(spark.createDataFrame(list(found.items()), "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (3, 2), (7, 5)]
    assert all(r.coverage == 1 and r.verbatim for r in got)
    assert found[1][got[0].begin:got[0].stop].lower() == "who wrote hamlet" or got[0].doc_id != 1
