"""Corpus operators against plain versions of the same rules, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from labelwise.llm import exact_dedup, simhash
from labelwise.llm.components import connected_components
from labelwise.llm.decontaminate import common_subsequence, leaked_items
from labelwise.llm.exact_dedup import find_exact_copies
from labelwise.llm.html import extract_main_text, main_text
from labelwise.llm.language import fit_language_model, identify_language
from labelwise.llm.packing import pack_documents, plan_sequences
from labelwise.llm.quality import score_quality
from labelwise.llm.sharding import assign_cells, ring_owners, shard_documents
from labelwise.llm.simhash import find_near_copies, fingerprint
from labelwise.llm.token_files import read_documents, read_token_store, write_token_store
from labelwise.llm.tokens import ID, Encoder, tokenizer_text
from labelwise.llm.unigram import SPACE, PieceCounter, read_pieces

SCHEMA = "doc_id bigint, text string, lang string, row string, name string, part int, hash string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n", "a", "A  b\n\n c ", "é" * 5000, "<|endoftext|> x", "\t", "word " * 30_000, "a", "a\x1c b"]


def documents(spark, texts, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, x, None, "r", "n", 1, "h") for i, x in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Invented prose: words by rank, the first ones often."""
    r = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** r.random())}x" for _ in range(words))


def components_of(nodes, links):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Title &amp; more</h1><p><b>First&nbsp;part<br>goes   on.<p>Second <a href="x">link</a> here.</p>
    <script>var a = "</p>";</script><form><input><p>Your name</p></form><ul><li>One<li>Two</ul>
    <section id="comments"><p>A reader's remark that is rather long, longer than the rest.</p></section></article>
    <aside><p>Also of interest</p></aside><footer>&copy; 2026</footer></body></html>"""
    assert main_text(page) == "Title & more\nFirst part goes on.\nSecond link here.\nOne\nTwo"
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>only"), (5, "</div><")], "id int, html string")
    found = {x.id: x.text for x in rows.select("id", extract_main_text(rows).alias("text")).collect()}
    assert found == {1: main_text(page), 2: "", 3: "", 4: "only", 5: "<"}


def test_main_text_finds_an_unmarked_article_by_density():
    story = "".join(f"<p>{prose(i, 60)}.</p>" for i in range(5))
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(20))
    page = f"<body><div><ul>{links}</ul></div><div><div>{story}</div></div></body>"
    assert main_text(page) == "\n".join(f"{prose(i, 60)}." for i in range(5))


def test_main_text_is_a_story_beside_teaser_articles():
    story = [f"{prose(i, 60)}." for i in range(5)]
    cards = "".join(f"<article><h3><a href='/{i}'>{prose(i, 4)}</a></h3><p>{prose(50 + i, 8)}</p></article>" for i in range(6))
    paragraphs = "".join(f"<p>{x}</p>" for x in story)
    for page in (f"<div><div>{paragraphs}</div><div>{cards}</div></div>", f"<main>{cards}<div>{paragraphs}</div></main>"):
        assert main_text(f"<body>{page}</body>") == "\n".join(story)


@pytest.mark.parametrize(
    "page",
    [
        "<form id='aspnetForm'><div>{0}{1}</div><div class='sidebar'><p>Aside</p></div></form>",
        "<div class='content-sidebar-wrap'><article>{0}{1}</article><div class='sidebar'><p>Aside</p></div></div>",
        "<div class='elementor-widget text-editor'>{0}</div><div class='elementor-widget text-editor'>{1}</div>",
        "<div>{0}{1}</div><form><p>Your name</p></form><span class='social'>Follow us</span>",
    ],
)
def test_main_text_inside_layout_named_like_something_else(page):
    story = [f"{prose(i, 60)}." for i in range(6)]
    halves = ["".join(f"<p>{x}</p>" for x in part) for part in (story[:3], story[3:])]
    assert main_text(f"<body>{page.format(*halves)}</body>") == "\n".join(story)


def test_main_text_is_a_short_article_above_long_comments():
    remarks = "".join(f"<p>{prose(i, 60)}</p>" for i in range(9))
    page = f"<div><h1>Title</h1><p>{prose(90, 40)}</p></div><div class='comments'>{remarks}</div>"
    assert main_text(f"<body>{page}</body>") == f"Title\n{prose(90, 40)}"


@pytest.mark.parametrize("beside", ["div class='sidebar'", "ol class='commentlist'", "section class='replies'"])
def test_main_text_prefers_a_short_story_to_a_long_side_block(beside):
    story = f"<h1>Title</h1><p>{prose(91, 12)}</p>"
    for tag in ("article", "div"):
        page = f"<body><{tag}>{story}</{tag}><{beside}><p>{prose(92, 60)}</p></{beside.split()[0]}></body>"
        assert main_text(page) == f"Title\n{prose(91, 12)}"


def test_main_text_has_short_sections_of_a_story():
    sections = [prose(93, 25), prose(94, 6), prose(95, 60)]
    for tag in ("div", "section class='part'"):
        parts = "".join(f"<{tag}><p>{x}</p></{tag.split()[0]}>" for x in sections)
        page = f"<body><div>{parts}<div class='legal'><p>All rights</p></div></div></body>"
        assert main_text(page) == "\n".join(sections)


@pytest.mark.parametrize(
    "page",
    [
        "<b>x</i>" * 50_000,
        "<i><p>" + "<b>x</i>" * 50_000,
        "<div class='widget'>" * 20_000 + "x",
        "<article>" + "<div><ul><li><a>y</a></ul>x" * 10_000,
        "<div><div class='widget'>y</div>" * 20_000 + "<p>" + "x" * 50_000,
    ],
    ids=["end tags", "end tags in a paragraph", "nested names", "nested lists", "names at all depths"],
)
def test_main_text_takes_time_in_proportion_to_the_page(page):
    start = time.process_time()
    assert main_text(page).count("x") == page.count("x")
    assert time.process_time() - start < 10


def test_encoder_gives_the_ids_of_the_library():
    random.seed(1)
    parts = ["a", "b", " ", "  ", "\n", "\t", "'s", "<|endoftext|>", "é", "1", ".", "\xa0", "\x1c", "'", "x", "!", "word"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(20_000)]
    texts += [f"word{i} other\u3000{i} a\x1cb\x85 c\u200b \xa0d Ġe, end.\n\n next{i}\tlast \n" for i in range(150)]
    texts += [" ".join(f"w{i}" for i in range(start, start + 100)) for start in range(5)]
    encoder = Encoder(tokenizer_text(TOKENIZER), kept_pieces=50)
    plain = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, ID).tobytes() for x in plain]


def test_encoder_memory_is_bounded_for_long_lines():
    encoder = Encoder(tokenizer_text(TOKENIZER), kept_pieces=1_000)
    lines = ["".join(chr(0x4E00 + (i * j) % 20_000) for j in range(1, 3_000)) for i in range(1, 60)]
    for line in lines:
        assert encoder.encode([line]) == [np.array(encoder.tokenizer.encode(line).ids, ID).tobytes()]
    assert len(encoder.known.ids) < 1 << 19


@pytest.mark.parametrize("texts", [ODD_TEXTS, []])
def test_token_store_round_trip(spark, tmp_path, texts):
    docs, path = documents(spark, texts), str(tmp_path / "store")
    write_token_store(docs, path, tokenizer_text(TOKENIZER), block_documents=2)
    plain = [x.ids + [0] for x in Tokenizer.from_file(TOKENIZER).encode_batch([x or "" for x in texts])]
    found = sorted(read_token_store(spark, path).collect())
    assert [np.frombuffer(x.ids, ID).tolist() for x in found] == plain
    assert [x.start for x in found] == [sum(map(len, plain[:i])) for i in range(len(plain))]
    if texts:
        some = {x.doc_id: np.frombuffer(x.ids, ID).tolist() for x in read_documents(spark, path, [4, 7]).collect()}
        assert some == {4: plain[4], 7: plain[7]}


def test_exact_copies_match_grouping_by_text(spark, monkeypatch):
    texts = [*ODD_TEXTS, "x" * 100, "x" * 99 + "y", "x" * 100, "y" + "x" * 99, "x" * 64, "x" * 65, None]
    groups = defaultdict(list)
    for i, x in enumerate(texts):
        groups[x or ""].append(i)
    expected = [
        (i, max(groups[x or ""]), len(groups[x or ""]), i == max(groups[x or ""]), hashlib.sha256((x or "").encode()).hexdigest())
        for i, x in enumerate(texts)
    ]
    assert sorted(map(tuple, find_exact_copies(documents(spark, texts), block_bytes=8).collect())) == expected
    # keys that clash at first: others are tried until no two blocks share one
    key = exact_dedup.block_key
    weak = lambda block, attempt: F.struct(F.octet_length(block).alias("high")) if attempt == 0 else key(block, attempt)
    monkeypatch.setattr(exact_dedup, "block_key", weak)
    assert sorted(map(tuple, find_exact_copies(documents(spark, texts), block_bytes=8).collect())) == expected


def test_exact_copies_of_repeated_and_missing_ids(spark):
    found = find_exact_copies(documents(spark, ["a", "a", "a", "b"], [1, 1, None, None])).collect()
    assert sorted((x.keep_id is None, x.group_size, x.kept) for x in found) == [
        (False, 3, False), (False, 3, False), (False, 3, True), (True, 1, True)
    ]
    assert find_exact_copies(documents(spark, [])).count() == 0


def test_connected_components(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)]
    links += [(r.randrange(200, 300), r.randrange(200, 300)) for _ in range(60)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert dict(map(tuple, found.collect())) == components_of({x for link in links for x in link}, links)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(x.encode(), seed=42).intdigest() for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_rows", [4, 8192])
def test_near_copies_match_all_pairs(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash.link_fingerprints, "__defaults__", (bucket_rows,))
    texts = list(ODD_TEXTS)
    for base in range(6):
        words = prose(base, 150).split()
        for i in range(12):
            changed = list(words)
            changed[(i * 7) % 150 : (i * 7) % 150 + i % 4] = ["new"] * (i % 4)
            texts.append(" ".join(changed))
    prints = [plain_fingerprint(x) for x in texts]
    assert [fingerprint(x, 4) % 2**64 for x in texts] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    found = find_near_copies(documents(spark, texts)).collect()
    assert {x.doc_id: x.component_id for x in found} == components_of(range(len(texts)), near)
    assert len({x.component_id for x in found}) < len(texts) - 20


def test_shards_are_even_and_move_little(spark):
    texts = ["é"] * 500 + [None, ""] + [str(i) for i in range(501)]
    found = shard_documents(documents(spark, texts), 8).toPandas()
    assert sorted(found["doc_id"]) == list(range(len(texts)))
    sizes = found.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
    assert sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["nunique"]).all()
    first = found.set_index("doc_id").loc[0]
    assert (first["size"], first["text_crc32"]) == (3, zlib.crc32("é".encode()))
    assert shard_documents(documents(spark, []), 3).count() == 0
    assert shard_documents(documents(spark, ["a"] * 20, [1] * 10 + [None] * 10), 4).groupBy("shard").count().count() == 4


def test_a_new_shard_moves_few_keys():
    counts, shard_of = np.full(4096, 10), []
    for shards in (8, 9):
        room = np.full(shards, int(counts.sum() * 1.25 / shards))
        runs = assign_cells(counts, ring_owners(shards, 4096, 128), room)
        assert (runs["last"] - runs["first"]).sum() == counts.sum()
        keys = {(x.cell, k): x.shard for x in runs.itertuples() for k in range(x.first, x.last)}
        shard_of.append(keys)
    moved = np.mean([shard_of[0][key] != shard for key, shard in shard_of[1].items()])
    assert moved < 0.2


def test_packing_uses_every_token_once(spark):
    texts = [*ODD_TEXTS, *(prose(i, 40 + 13 * i) for i in range(40))]
    plain = [np.array(x.ids + [0], ID) for x in Tokenizer.from_file(TOKENIZER).encode_batch([x or "" for x in texts])]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for x in pack_documents(documents(spark, texts), tokenizer_text(TOKENIZER), capacity=256).collect():
        assert zlib.crc32(plain[x.doc_id][x.start : x.start + x.length].tobytes()) == x.ids_crc32
        sequences[x.sequence_id].append((x.offset, x.length))
        pieces[x.doc_id].append((x.piece, x.start, x.length))
    for doc_id, ids in enumerate(plain):
        found = sorted(pieces[doc_id])
        assert [x[0] for x in found] == list(range(-(-len(ids) // 256))) and all(x[2] == 256 for x in found[1:])
        assert [x[1] for x in found] == [sum(y[2] for y in found[:i]) for i in range(len(found))]
    for found in sequences.values():
        found.sort()
        assert [x[0] for x in found] == [sum(y[1] for y in found[:i]) for i in range(len(found))]
        assert sum(x[1] for x in found) <= 256
    assert len(sequences) <= 1.02 * sum(map(len, plain)) / 256 + 1
    assert pack_documents(documents(spark, []), tokenizer_text(TOKENIZER)).count() == 0


def test_plan_fills_gaps_exactly():
    plan = plan_sequences({60: 4, 40: 2, 25: 1, 15: 1, 20: 1, 10: 2}, 100)
    assert sum(n for _, n in plan) == 4 and all(sum(lengths) == 100 for lengths, _ in plan)


def test_leaks_are_found_verbatim_and_paraphrased(spark):
    items = [prose(1000 + i, 20 + i) for i in range(30)]
    words = items[7].split()
    paraphrased = " ".join(word for i, word in enumerate(words) if i % 4)
    wrong = paraphrased.replace(words[1], "other")
    clean = [prose(i, 300) for i in range(40)]
    texts = [*ODD_TEXTS, *clean, f"{clean[0]} {items[3].upper()}. {clean[1]}", f"{clean[2]} {paraphrased}", items[5], wrong]
    rows = [*enumerate(items), (3, items[3]), (90, None), (91, ""), (92, "a"), (None, items[5])]
    benchmark = spark.createDataFrame(
        [(i, x, words[1] if i == 7 else None) for i, x in rows], "item_id bigint, text string, answer string"
    )
    docs = documents(spark, texts)
    found = docs.select("doc_id", F.explode(leaked_items(docs, benchmark)).alias("x")).select("doc_id", "x.item_id")
    n = len(texts)
    assert set(map(tuple, found.collect())) == {(n - 4, 3), (n - 3, 7), (n - 2, 5), (n - 2, None)}
    assert docs.where(F.size(leaked_items(docs, benchmark.limit(0))) > 0).count() == 0
    empty = documents(spark, [])
    assert empty.where(F.size(leaked_items(empty, benchmark)) > 0).count() == 0


def leaked_pairs(docs, benchmark, **options):
    found = docs.select("doc_id", F.explode(leaked_items(docs, benchmark, **options)).alias("x"))
    return set(map(tuple, found.select("doc_id", "x.item_id").collect()))


def test_leaks_of_a_large_benchmark_match_trying_all_items(spark):
    items = [prose(5000 + i, 8 + i * 193 // 5000) for i in range(5000)]
    texts = [f"{prose(i, 90)} {items[i * 199]} {prose(100 + i, 70)}" for i in range(25)]
    expected = set()
    for number, item in enumerate(x.split() for x in items):
        places = {word: sum(1 << i for i, x in enumerate(item) if x == word) for word in item}
        for doc, text in enumerate(x.split() for x in texts):
            reach = len(item) + 16
            for begin in range(0, len(text), reach):
                near = text[begin : begin + 2 * reach]
                known = places.keys() & set(near)
                if sum(x in known for x in item) >= 0.6 * len(item):
                    if common_subsequence(item, places, near) / len(item) >= 0.6:
                        expected.add((doc, number))
    assert {(i, i * 199) for i in range(25)} <= expected
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert leaked_pairs(documents(spark, texts), benchmark, verbatim=0.6) == expected


def test_leaks_that_a_third_of_short_documents_share(spark):
    items = [prose(3000 + i, 25) for i in range(20)]
    texts = [f"{prose(i, 30)} {items[4] if i % 3 == 0 else prose(500 + i, 25)} {prose(900 + i, 20)}" for i in range(300)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert leaked_pairs(documents(spark, texts), benchmark) == {(i, 4) for i in range(0, 300, 3)}


def test_paraphrases_of_items_without_an_answer(spark):
    items = [" ".join(f"w{i * 7 % 40}x" if i % 2 else f"item{n}word{i}" for i in range(20)) for n in range(10)]
    kept = [[word for i, word in enumerate(x.split()) if i not in (0, 2, 5, 11, 15, 17)] for x in items]
    other = [[word for i, word in enumerate(x.split()) if i not in (0, 2, 4, 6, 8)] for x in items]
    texts = [f"{prose(i, 50)} {' '.join(x)} {prose(50 + i, 50)}" for i, x in enumerate(kept + other)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    # of five rare words, the first ten texts lack two and the others all
    assert leaked_pairs(documents(spark, texts), benchmark) == {(i, i) for i in range(10)}


def test_short_items_are_found_word_for_word(spark):
    rows = [(1, "Who wrote Faust?", None), (2, "Capital of Peru", "Lima"), (3, "Boron", "B 5"), (4, "Boron", None)]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string, answer string")
    texts = ["x who wrote  faust y", "who wrote about Faust", "capital of Peru: Lima", "the capital of Peru", "boron (b, 5)", "boron"]
    assert leaked_pairs(documents(spark, texts), benchmark) == {(0, 1), (2, 2), (4, 3)}


def test_quality_is_learned(spark):
    good = [prose(i, 80) for i in range(150)]
    bad = [" | ".join(x.split()[:30]) if i % 2 else x.upper().replace(" ", "!! ") for i, x in enumerate(good)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = [(i, i < 150) for i in range(300) if i % 3] + [(0, None), (-1, True)]
    known = spark.createDataFrame(labels, "doc_id bigint, good boolean").select("doc_id", F.col("good").cast("int").alias("label"))
    scores = {x.doc_id: x.score for x in score_quality(docs, known).collect()}
    assert len(scores) == 300 + len(ODD_TEXTS) and all(0 <= x <= 1 for x in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in range(0, 300, 3)]) > 0.95
    assert {x.score for x in score_quality(docs, known.limit(0)).collect()} == {0.5}


def test_languages_by_words_and_by_parts_of_unseen_words(spark):
    english, german = "the house and the garden are with that thing", "das haus und der garten sind mit dem ding"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(20)]
    model = fit_language_model(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "id int, text string, lang string"))
    texts = {"The garden": "en", "der Garten": "de", "thething": "en", "undder": "de", "": "und", "12 ½ %": "und", None: "und"}
    asked = spark.createDataFrame([(x,) for x in texts], "text string")
    found = asked.select("text", identify_language(model, F.col("text")).alias("x")).collect()
    assert {x.text: x.x.lang for x in found} == texts
    assert all(0 <= x.x.score <= 1 for x in found)
    empty = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert [x[0].lang for x in asked.select(identify_language(empty, F.col("text"))).collect()] == ["und"] * len(texts)


def test_long_words_are_counted_but_not_kept():
    counter = PieceCounter([(SPACE, -1.0), ("x", -1.0), ("xx", -1.5)], byte_fallback=False)
    assert counter.count("x" * 1001 + " xx") == (1 + 501 + 2, -1.0 - 751.0 - 2.5)
    assert list(counter.words) == ["xx"]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_token_counts_match_the_unigram_model(byte_fallback):
    pieces, _ = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spelled = [(f"<0x{i:02X}>", 0.0) for i in range(256)] if byte_fallback else []
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *spelled], 0, byte_fallback))
    random.seed(2)
    parts = ["a", "b", "the", "é", "漢", "☃", "\U0001f600", "ꙮ", " ", "in", "ß", "tion", "\n"]
    counter = PieceCounter(pieces, byte_fallback, cached_words=100)
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randrange(12)))
        assert counter.count(text)[0] == len(plain.encode("".join(SPACE + x for x in text.split())).ids), text
    assert counter.count(None) == counter.count("") == (0, 0.0)
