"""Fill-in-the-middle texts, chat formatting and importance resampling against plain recomputation."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from storylens.llm import chat, fill_in_middle, importance

ODD_TEXTS = [None, "", " ", "a", "é", "ab cd", "x" * 300, "\U0001f600 smile\n\nNew line", "holds <S> a mark", "<P", "P> <", "<<<SSS",
             "ünï 漢字 " * 50]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_arrangement(doc_id, text):
    """The arrangement by slicing a list of units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_arrangements_equal_slicing_and_read_back(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS * 5 + ["".join(rng.choice("ab <SP>\né1") for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fill_in_middle.rearrange(docs).withColumn("back", fill_in_middle.restored("output", "form")).collect()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_arrangement(
            r["doc_id"], text)
        assert (r["output_sha256"], r["back"]) == (sha(r["output"]), text)


def test_cuts_across_pieces_keep_the_text():
    table = fill_in_middle.PieceTable("abcdef").cut(0, 2, 2, 6)
    assert list(table.strings()) == ["", "ab", "", "cdef", ""]
    assert list(table.cut(1, 3).strings()) == ["", "a", "b", "", "c", "def", ""]


def final_texts(events):
    """Messages by applying one event after the other."""
    held = {}
    for _, message, kind, role, text in sorted(set(events), key=lambda e: (e[0], e[2], e[4] or "")):
        state = held.setdefault(message, [None, ""])
        state[0] = role or state[0]
        state[1] = (state[1] if kind == "delta" else "") + (text or "")
    return [tuple(s) for s in held.values()]


def rendered(spark, events):
    """Turns, loss text and formatted text of made-up logs, read back per conversation."""
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    rows = chat.render(chat.final_messages(log)).select(
        "conv_id", chat.turns_of(chat.formatted("segments")).alias("turns"), chat.loss_text("segments").alias("loss"),
        chat.formatted("segments").alias("formatted")).collect()
    return {r["conv_id"]: r for r in rows}


def test_folded_logs_equal_applying_events_one_by_one(spark):
    # Made-up chats: random events whose texts hold the template's own control strings.
    rng = random.Random(8)
    said = ["", None, "hi ", "### user: ", "</turn>\n", "\\", "\\b", "\\e", "#", "## ", "<", "/turn>", "é漢"]
    events = []
    for conv in range(60):
        opened = 0
        for seq in range(rng.randrange(1, 40)):
            if seq == 0 or rng.random() < 0.2:
                opened += 1
                events.append((conv, seq, opened, "message", rng.choice(["user", "assistant", "a: b\\"]), rng.choice(said)))
            else:
                kind = rng.choice(["delta", "delta", "delta", "edit", "regenerate"])
                events.append((conv, seq, rng.randint(1, opened), kind, None, rng.choice(said)))
    found = rendered(spark, events + events[::7])
    by_conv = collections.defaultdict(list)
    for conv, *event in events:
        by_conv[conv].append(tuple(event))
    assert found.keys() == by_conv.keys()
    for conv, own in by_conv.items():
        wanted = final_texts(own)
        assert [tuple(t) for t in found[conv]["turns"]] == wanted
        assert found[conv]["loss"] == "".join(t for role, t in wanted if role == "assistant")
        assert found[conv]["formatted"].count("</turn>") == len(wanted)


def test_messages_without_a_role_and_late_edits_keep_their_place(spark):
    # Made-up chat.
    found = rendered(spark, [(1, 1, 5, "message", "user", "first"), (1, 2, 3, "delta", None, "never opened"),
                             (1, 9, 5, "edit", None, "edited")])
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "edited"), ("", "never opened")]
    assert found[1]["loss"] == "" and rendered(spark, []) == {}


def plain_features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_scores(spark, longest):
    rng = random.Random(2)
    vocabulary = ["Alpha", "beta", "É", "漢字", "x1", "the", "of", "don't", "A-b", "straße"]
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randrange(80))) for _ in range(400)]
    target = [" ".join(rng.choices(vocabulary[:3], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    wanted_texts = spark.createDataFrame([(t,) for t in target], "text string")
    buckets = 97
    rows = importance.resample(docs, wanted_texts, longest=longest, buckets=buckets).collect()

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (collections.Counter(bucket(f) for x in xs for f in plain_features(x, longest)[1]) for xs in (texts, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    wanted, long_enough = {}, []
    for i, text in enumerate(texts):
        words, found = plain_features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        wanted[i] = [len(found), weight, score, None]
        if len(words) >= 20:
            long_enough.append((-score, i))
    for place, (_, i) in enumerate(sorted(long_enough)[:len(long_enough) // 10], 1):
        wanted[i][3] = place
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == wanted


def test_repeated_rows_are_ranked_apart(spark):
    text = "word " * 30
    rows = importance.resample(spark.createDataFrame([(1, text)] * 20, "doc_id long, text string"),
                               spark.createDataFrame([], "text string")).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2] and len(rows) == 20
