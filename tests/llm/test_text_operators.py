"""Single-text rules of the language-model operators against plain readings of the same rules."""

from __future__ import annotations

import random
import re

import numpy as np

from tidemark.llm.benchmark_overlap import search, test_strings as build_tables
from tidemark.llm.html_text import main_text
from tidemark.llm.near_duplicates import draws, similarity, weighted_shingles
from tidemark.llm.repeated_passages import chunk_limits, distinct_neighbours
from tidemark.llm.text import words

# All texts here are made up for the tests.


def test_words_fold_ascii_only():
    assert words("Été, THE_end-2x\n".encode()) == ["Été".encode(), b"the", b"end", b"2x"]
    assert words(b"") == words(b" .,\n") == []


def test_search_finds_every_window_that_a_plain_scan_finds():
    rng = random.Random(3)
    for _ in range(60):
        items = [(str(k), [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 7))]) for k in range(4)]
        text = [rng.choice([b"a", b"b", b"c"]) for _ in range(40)]
        hit, found = set(), set()
        for item, tokens in items:
            size = min(4, len(tokens))
            for k in range(len(tokens) - size + 1 if tokens else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == tokens[k:k + size]:
                        hit |= set(range(at, at + size))
                        found.add(item)
        runs, holders = search(text, build_tables(items, 4))
        assert {k for a, b in runs for k in range(a, b + 1)} == hit
        assert holders == found


def test_class_names_do_not_drop_the_article():
    text = "<p>The article has a paragraph, and commas, and it is long enough to count.</p>" * 3
    side = '<div class="sidebar"><p>Read this too</p></div>'
    for page in (f'<div class="widget-page">{text}{side}</div>', f'<article class="post tag-social">{text}{side}</article>',
                 f'<div class="post comments-open"><article>{text}</article></div>{side}'):
        assert main_text(page).count("The article") == 3 and "Read this" not in main_text(page)


def test_short_sections_of_an_article_stay():
    long = "".join(f"<p>Paragraph {k}, which is long enough, and has commas, to score well.</p>" for k in range(10))
    page = f"<body><div><div>{long}</div><div><h2>Last</h2><p>One sentence.</p></div></div></body>"
    assert main_text(page).endswith("score well.\n\nLast\n\nOne sentence.")


def test_main_text_keeps_the_whole_article_only():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body class="has-sidebar">
      <header class=masthead>Site name</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies, a lot of them.</div>
      <article><header><h1>A title &amp; more</h1><span>by someone</span></header>
      <p>First, with <b>bold</b>   words,<br>and more.<p>Second&nbsp;one.
      <section><h2>Part</h2><ul><li>one<li>two</ul><blockquote>Quoted.</blockquote></section>
      <form><input><p>Sign up</p></form><div id="comments"><p>Nice, very nice, really.</p></div></article>
      <aside><p>Read also, among others, these.</p></aside><footer><p>&copy; us</p></footer></body></html>"""
    assert main_text(page).split("\n\n") == [
        "A title & more", "First, with bold words, and more.", "Second one.", "Part", "one", "two", "Quoted."]
    assert main_text("") == main_text("<nav><a>x</a></nav>") == ""
    assert main_text("<p>Only this") == "Only this"


def test_chunks_survive_an_insertion():
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(400)).encode()
    limits = chunk_limits(text)
    assert b"".join(text[a:b] for a, b in zip(limits, limits[1:])) == text
    assert all(text[a:b].decode() for a, b in zip(limits, limits[1:]))
    before, after = distinct_neighbours(text), distinct_neighbours(text[:500] + b"something new" + text[500:])
    assert len(before - after) <= 4
    assert distinct_neighbours(b"") == set()


def test_draws_agree_as_often_as_texts_are_similar():
    rng, idf, agreed, real = random.Random(9), np.full(1 << 20, 2.0, np.float32), [], []
    for _ in range(60):
        tokens = [f"w{rng.randint(0, 10**6)}" for _ in range(150)]
        changed = list(tokens)
        for k in rng.sample(range(150), 4):
            changed[k] = "other"
        left, right = (weighted_shingles(" ".join(t).encode(), idf) for t in (tokens, changed))
        real.append(similarity(left, right))
        agreed.append(np.mean(draws(*left) == draws(*right)))
    assert abs(np.mean(agreed) - np.mean(real)) < 0.03


def test_word_pattern_matches_the_contracted_classes():
    text = "Ab_9 é-Z\x7f\tq"
    plain = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    assert [w.decode() for w in words(text.encode())] == plain
