"""Functions on single texts against plain versions of what they compute."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from barlake.llm import bpe, chat, html_text, ngrams, quality, secrets, simhash


def random_texts(alphabet, n=200, size=80):
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(size))) for _ in range(n)]


def test_secret_spans_equal_whole_text_search():
    # all credentials here are made up for the test
    parts = ["token", "=", "secret: ", "api_key", "APIKEY='", "AKIA", "ABCDEFGH12345678", "deadbeef" * 4, "abc", " ", "é", "K", "\n"]
    for text in random_texts(parts, 500, 12):
        want = [("assign", m) for m in secrets.ASSIGN.finditer(text) if len(m[2]) >= 8]
        want += [("access", m) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 16]
        want += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want = sorted((m.start(), secrets.KINDS.index(k), m.end()) for k, m in want)
        assert [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in secrets.secret_spans(text)] == want


def test_tokens_with_a_checksum_need_the_right_one():
    # a made-up token: thirty characters and their checksum
    body = "a1" * 15
    good = next(body + c for c in (checksum(body),))
    assert [s["kind"] for s in secrets.secret_spans(f"x ghp_{good} y")] == ["github"]
    assert secrets.secret_spans(f"x ghp_{body}zzzzzz y") == []
    assert secrets.redacted(f"x ghp_{good} y") == "x [SECRET] y"
    assert secrets.redacted(None) is None and secrets.redacted("") == ""


def checksum(body):
    import zlib
    crc, out = zlib.crc32(body.encode()), ""
    while len(out) < 6:
        out = secrets.BASE62[crc % 62] + out
        crc //= 62
    return out


def test_repeated_words_equal_a_count_by_position():
    for text in random_texts("ab ", 300, 60):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        assert quality.measures(text)["n_repeat_words"] == len(covered)


def test_measures_of_odd_texts():
    assert set(quality.measures(None).values()) == {0} == set(quality.measures("").values())
    counts = quality.measures("# é b\n\n# é b\n \nX")
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (5, 9, 2, 1)


def test_fingerprint_equals_bit_by_bit_majority():
    for text in [None, "", " \n", "One", "one two", "A b c d A b c d e", "é " * 40000]:
        words = (text or "").lower().split()
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % 2**64 == want


def test_close_groups_equal_all_pairs():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**14, 300).astype(np.uint64))
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert simhash.close_groups(prints, 2).tolist() == group


def test_some_mask_hides_every_small_difference():
    masks = simhash.block_masks(2)
    for a in range(64):
        for b in range(64):
            assert any(not (1 << a | 1 << b) & m % 2**64 for m in masks)


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_token_ids_equal_another_encoder(encoder):
    import tiktoken
    other = tiktoken.Encoding("other", pat_str=bpe.PATTERN.pattern, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(encoder.tokens)})
    odd = ["", "a" * 3000, " " * 2000 + "x", "\n\n \t x \n y.", "<|endoftext|>", "it's we'll 12²"]
    for text in odd + random_texts("ab .'\n1é漢🙂\t ", 400):
        ids = encoder.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


@pytest.mark.parametrize("size", [0, 1, 2, 256, 257, 4096])
def test_each_token_has_its_own_slot(size):
    keys = [i.to_bytes(3, "big") for i in range(size)]
    slots = bpe.PerfectHash(keys)
    assert sorted(map(slots.slot, keys)) == list(range(size))


def test_a_vocabulary_of_single_bytes_loads():
    single = bpe.Encoder([bytes([i]) for i in range(256)])
    assert single.encode("a é").tolist() == list("a é".encode()) and single.decode(single.encode("a é")) == "a é".encode()


def test_full_memory_changes_nothing(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY", 4)
    fresh = bpe.Encoder(encoder.tokens)
    for text in ["one two three four five six seven one two three"] * 2:
        assert fresh.encode(text).tolist() == encoder.encode(text).tolist()


def test_chat_text_reads_back_and_mask_covers_the_assistant(encoder):
    # turns made up to hold the template's own control strings
    pieces = ["### ", "</turn>", "\\", "\n", "#", " ", "a", "é", "### assistant\n"]
    texts = random_texts(pieces, 300, 8)
    for i in range(0, len(texts), 3):
        turns = [{"role": role, "text": text} for role, text in zip(("user", "assistant", "assistant"), texts[i:i + 3])]
        made = chat.format_turns(turns, encoder)
        assert chat.read_turns(made["text"]) == [(t["role"], t["text"]) for t in turns]
        data = made["text"].encode()
        learnt = [chat.unescape(data[s["start"]:s["end"]].decode()) for s in made["spans"]]
        assert learnt == [t["text"] for t in turns[1:] if t["text"]]


def test_page_text_leaves_out_clutter():
    page = """<html class="has-sidebar"><head><title>t</title></head><body><nav>menu</nav><!-- <p>no</p> -->
      <div class="post-12 x"><h1>Head &amp; more</h1><p>One <b>t</b>wo<p>three<script>"</p>"</script>
      <div class="adBox ad">buy</div><ul><li>four<li>five</ul><form>ask</form><div id="comments"><p>me too, me too</p></div></div>
      <footer>end</footer>"""
    path = html_text.best_path(page)
    assert path == "/html.has-sidebar/body/div.post-"
    assert html_text.Page(page).inside(path) == "Head & more One two three four five"
    assert html_text.Page("<p>only").inside("/gone") == "only"
    assert html_text.Page(None).inside(None) == html_text.Page("<div").inside(None) == ""


@pytest.mark.parametrize("article", [
    "<article><h1>Title</h1><div class=text><p>{0}<p>{0}</div></article>",
    "<article><h1>Title</h1><section><p>{0}</section><section><p>{0}</section></article>",
    "<div class=post><div class=top><h1>Title</h1></div><div class=text><p>{0}<p>{0}</div></div>",
    "<div class='content has-sidebar'><h1>Title</h1><p>{0}<p>{0}</div>",
    "<div id=job-search-guide><h1>Title</h1><div class=text><p>{0}<p>{0}</div></div>",
    "<div class=with-header><article><h1>Title</h1><p>{0}<p>{0}</article></div>",
    "<div id=search><main><h1>Title</h1><p>{0}<p>{0}</main></div>"])
def test_page_text_is_the_whole_article(article):
    body = "some words of the body, " * 9
    links = "<div class=more><a href=/1>another page</a> <a href=/2>one more page</a></div>"
    comments = f"<div id=comments><article class=comment><p>{'a reply ' * 99}</article></div>"
    page = html_text.Page(f"<html><body><div class=ad>buy</div>{article.format(body)}{links}{comments}<div class=end>Imprint</div></body></html>")
    assert page.inside(page.path(page.best())) == " ".join(f"Title {body} {body}".split())


@pytest.mark.parametrize("page", [
    "<body><div><a title=don't href=/x>Title</a><p>{0}<p>It's {0}</div></body>",
    "<body><form id=main-form action=/x><div class=menu>Home</div><div class=text>Title<p>{0}<p>It's {0}</div></form></body>",
    "<body><div>Title<p>{0}<p>It's {0}</div><form>Your address <input></form></body>"])
def test_apostrophes_and_forms_lose_no_article(page):
    body = "some words of the body, " * 9
    assert html_text.Page(page.format(body)).inside(None) == " ".join(f"Title {body} It's {body}".split())


@pytest.mark.parametrize("opened", ["<div>x ", "<div class=ad><a>x ", "<section><article>x "])
def test_deep_nesting_takes_no_longer_than_flat_markup(opened):
    page = html_text.Page(opened * 20000 + "</p></b>" * 20000)
    assert page.inside(page.path(page.best())) in ("", " ".join("x" * 20000))


def test_ngrams_stay_inside_words():
    both = set(ngrams.ngram_ids("Ab, cd!", (3,)).tolist())
    assert both == set(ngrams.ngram_ids("ab", (3,)).tolist()) | set(ngrams.ngram_ids("CD", (3,)).tolist())
    assert len(ngrams.ngram_ids(None, (2, 3))) == len(ngrams.ngram_ids("12 ?", (3,))) == 0
