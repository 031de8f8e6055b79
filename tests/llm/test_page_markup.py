"""Broken markup, and article sections named like what lies around articles."""

from __future__ import annotations

import time

import pytest

from corvid.llm.pages import main_text


@pytest.mark.parametrize("broken", ["<p ", "<p a=\"", "<p a='x\"", "<!", "<p =", "<div <", "</", "<a b='>\"", "<script", "&#"])
def test_broken_markup_is_read_in_linear_time(broken):
    begun = time.process_time()
    main_text("<article>Text.</article>" + broken * (1_000_000 // len(broken)), ())
    assert time.process_time() - begun < 3


def test_odd_quotes_stay_inside_tags():
    assert main_text('<article><p title="5" tall">Hello</p><p a = \'x>y\'>there</p></article>', ()) == "Hello\nthere"


def test_sections_about_the_subject_stay():
    page = "<article>{}</article>"
    for kept in ("id='search-algorithms'", "class='related-work'", "class='part notice-of-meeting'"):
        assert main_text(page.format(f"<p>One.</p><section {kept}><p>Two.</p></section>"), ()) == "One.\nTwo."
    for dropped in ("id='comments'", "class='related-posts'", "class='wide comment-list'", "class='search_box'"):
        assert main_text(page.format(f"<p>One.</p><section {dropped}><p>Two.</p></section>"), ()) == "One."
