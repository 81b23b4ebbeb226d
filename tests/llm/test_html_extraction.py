"""Tests for HTML main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import batched, permutations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from segue.llm.html_extraction import infer_templates, extract_main_text
from segue.llm.kernels.html_guess import FLAG_GUESSED_MAIN, tokenize
from segue.llm.kernels.html_slots import TemplateClasses
from segue.llm.queries import template_html_extraction
from tests.llm.support import assert_columns_preserved, prose, with_conflicting_columns
from tests.support import read_records, rows

NAV_LINKS_HTML = "<div><a href=/a>a</a> | <a href=/b>b</a> | <a href=/c>c</a></div>"
LONG = prose("long", 90)
SHORT = prose("short", 20)


def pages(spark, records):
    return spark.createDataFrame(
        list(records), "page_id bigint, url string, html string"
    )


def extract_heuristic_text(markup: str) -> str:
    return "\n".join(
        text for _, text, flags in tokenize(markup) if flags & FLAG_GUESSED_MAIN
    )


def make_unlabeled_page(n: int) -> tuple[str, str]:
    """Return non-semantic HTML and its article text. Every sixth page has a comment longer than the article."""
    article = [
        prose(f"title{n}", 4),
        *(prose(f"{n}.{k}", 3 if n % 6 == 0 else 60) for k in range(2 + n % 3)),
    ]
    reply = prose(f"reply{n}", 400 if n % 6 == 0 else 8)
    markup = (
        f"<div class=a><a href=/>Home</a> {prose(n, 3)}</div><div class=b><h2>{article[0]}</h2>"
        + "".join(f"<p>{paragraph}" for paragraph in article[1:])
        + f"<p>Sign up for our letter</div><div class=c><p>{reply}</p></div>"
    )
    return markup, "\n".join(article)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next &amp;amp; &#x1F600; &lt;p&gt;",
            "a bold word\nnext &amp; 😀 <p>",
        ),
        (
            '<title>t</title><script>a="</p>"</script><!-- <p>no --><style>p{}</style><P title="a>b">yes',
            "yes",
        ),
        (
            "<article><header><h1>Head</h1>by me</header><p>text<aside><h1>no</aside><footer>no</article>",
            "Head\ntext",
        ),
        (
            "<main><p>text<form><p>no</form><div id=comments><article>a much longer reply</main>",
            "text",
        ),
        (
            "<form><div class='has-sidebar'><h1>Head</h1><p>text of it</div><div class=sidebar>no</form>",
            "Head\ntext of it",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>no</article>",
            "a\nb\nc\nd",
        ),
        ("<nav>no</nav><article></article><div class='cookie-bar'>no</div>", ""),
        ("1 < 2 </div> plain <p class='cut", "1 < 2\nplain"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article><p>text<div class=adSlot>no</div><p id=userComments>no<p class=side-bar>no",
            "text",
        ),
        (
            "<p>a <b class=ad><b>no</b> no</b>b <i style='display: none'>no</i><img hidden>c",
            "a b c",
        ),
        (
            "<article><p>one <ins class=adsbygoogle>never closed<p>two</article>",
            "one\ntwo",
        ),
        (
            "<body class=has-ads>plain <b style='overflow: hidden'>text</b>",
            "plain text",
        ),
        (
            "<article><pre>x = 1 <span class=comment># one</span></pre><p id=3ad4f1>text",
            "x = 1 # one\ntext",
        ),
        (
            "<article><table><thead><tr class=header><th class=header>a</thead><tr><td>b</table>",
            "a\nb",
        ),
        (
            "<article class='post tag-social no-comments'><div><p>text</div><p class=tag-menu>no",
            "text",
        ),
        (
            "<article><h1>Head</h1><p>text<section><article><p>a much longer reply</section>",
            "Head\ntext",
        ),
        ("<article><h1>Head</h1><article><p>text</article></article>", "Head\ntext"),
        (
            "<article><div class=header><h1>Head</h1>by me</div><p>text</article>",
            "Head\ntext",
        ),
        (
            "<div class=header><h1>no</div><div><div class=post-header><h1>Head</div><div><p>text</div>",
            "Head\ntext",
        ),
        (
            f"{NAV_LINKS_HTML}<h1><a>Head</a></h1><p>text{NAV_LINKS_HTML}<p>end{NAV_LINKS_HTML}",
            "Head\ntext\na | b | c\nend",
        ),
        (f"<article><p>some text{NAV_LINKS_HTML}</article>", "some text\na | b | c"),
        (
            "<div>" * 5000
            + "<nav>no</nav><article><p>text</article><div class=comments>long reply",
            "text",
        ),
        ("<div>" * 50_000 + "</section>" * 50_000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", "\ufffd A \ufffd"),
        (
            "<article><p>a<section id=related-work><h2>Related work</h2><p>b</section>"
            "<section id=market-share><p>c</section></article>",
            "a\nRelated work\nb\nc",
        ),
        (
            f"<article><p>a<div id=related-reading>{NAV_LINKS_HTML}</div><div class=related-posts>no</article>",
            "a",
        ),
        (
            "<div class=cookie-law-info><p>a much longer notice</div><div><p>text</div>",
            "text",
        ),
        (
            "<p>an <i id=ad-hoc>old</i> text <span role=navigation><a href=/>no</a></span>",
            "an old text",
        ),
        (
            f"<div class=x><h1>Head</h1><p>intro</div><div class=y><p>{LONG}</div>",
            f"Head\nintro\n{LONG}",
        ),
        (
            f"{NAV_LINKS_HTML}<div><p>{LONG}</div><div><p>{SHORT}</div><div><p>© us</div>",
            f"{LONG}\n{SHORT}",
        ),
        ("<article><section id=market-share><p>text</section></article>", "text"),
        (
            f"<div class=wide-sidebar-grid><article><header><h1>A</header><div><p>{SHORT}",
            f"A\n{SHORT}",
        ),
        (
            f"<title>Pie - Us</title><div id=t><h1>Us</h1><p>no</div><div><h2>Pie</h2>{LONG}",
            f"Pie\n{LONG}",
        ),
    ],
    ids=range(34),
)
def test_single_page_heuristic_extracts_main_text(markup, text):
    assert extract_heuristic_text(markup) == text


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> <h1> </h1> <article> </article> <main> <header> <a> </a> "
            "<title> </title> <!-- &# 1 x < > = ' "
            "<div\tid=market-share> <p\tclass=ad> <b\thidden> <li> <td> <br>".split(" ")
        )
    )
)
def test_tokenize_handles_arbitrary_markup(fragments):
    assert tokenize("".join(fragments))


def test_classes_must_be_ordered_and_nested():
    classes = TemplateClasses([[1, 2, 3], [4, 5], [6, 7]])
    assert list(classes.slots([0, 1, 4, 0, 5, 0, 2, 0, 3])) == [
        "",
        None,
        None,
        "/0.0/1.0",
        None,
        "/0.0",
        None,
        "/0.1",
        None,
    ]
    assert classes.broken([1, 4, 2, 5, 3]) == {1}
    assert classes.broken([1, 2, 7, 6, 3]) == {2}
    assert classes.broken([6, 1, 7, 2, 3, 4]) == {1, 2}


@given(st.lists(st.integers(0, 7), max_size=14))
def test_slots_yields_one_entry_per_token(tokens):
    assert len(list(TemplateClasses([[1, 2, 3], [4, 5], [6, 7]]).slots(tokens))) == len(
        tokens
    )


def test_template_corrects_single_page_heuristic_errors(spark, tight_limits):
    site_pages = [make_unlabeled_page(n) for n in range(25)]
    assert all(
        extract_heuristic_text(markup) != article for markup, article in site_pages
    )
    pages_df = pages(
        spark,
        [
            (n, f"https://News.example:80/{n}", markup)
            for n, (markup, _) in enumerate(site_pages)
        ],
    )
    templates = infer_templates(pages_df.where("page_id < 20"))
    assert rows(templates, "host") == [("news.example",)]
    assert rows(extract_main_text(pages_df, templates), "page_id", "text") == [
        (n, page[1]) for n, page in enumerate(site_pages)
    ]


def test_preserves_headings_and_table_labels_shared_by_all_articles(spark):
    records, expected = [], []
    for n in range(12):
        title, intro, flour, steps = (prose(f"{part}{n}", 12) for part in range(4))
        markup = (
            f"<div><h2>The Baker</h2><h1>{title}</h1><p>{intro}<h3>Our letter</h3><p>Sign up now"
            f"<h2>Ingredients</h2><table><tr><th>Flour<td>{flour}</table><h2>Method</h2><p>{steps}"
            f"<h3>Your say</h3><div class=comments>{prose(n, 5)}</div></div>"
        )
        records.append((n, f"http://baker.example/{n}", markup))
        expected.append(
            (
                n,
                "\n".join(
                    [title, intro, "Ingredients", "Flour", flour, "Method", steps]
                ),
            )
        )
    assert rows(extract_main_text(pages(spark, records)), "page_id", "text") == expected


def make_host_layout_pages() -> list[tuple[str, str, str]]:
    """Return (host, markup, article) tuples covering a different extraction failure mode per host."""
    host_pages, quote = [], prose("quote", 25)
    for n in range(20):
        title, *body = (prose(f"{part}{n}", 5 + 25 * part) for part in range(3))
        head = f"<title>{title} | Us</title>"
        body_html = "".join(f"<p>{paragraph}</p>" for paragraph in body)
        article = "\n".join([title, *body])
        reply_template = "<div class=e><p>{}<div>Reply</div></div>"
        replies = "".join(
            reply_template.format(prose((n, k), 150)) for k in range(2 + n % 3)
        )
        blockquote = f"<blockquote>{quote}</blockquote>" * (n % 4 == 0)
        boilerplate = f"<div class=q><p>{prose(n % 3, 20)}</div><div class=acme-comments><p>{prose(n, 30)}</div>"
        related_work = (
            f"<section id=related-work><h2>Related work</h2><p>{prose(n, 30)}</section>"
        )
        layouts = (
            f"<main><h1>{title}</h1>{body_html}</main>",
            f"<div id=w><h2>{title}</h2>{body_html}<p>Join us</div>",
        )
        host_pages += [
            (
                "loud",
                f"{head}<div class=b><h2>{title}</h2>{body_html}</div><div class=c>{replies}</div>",
                article,
            ),
            (
                "quotes",
                f"<article><h1>{title}</h1>{body_html}{blockquote}",
                article + f"\n{quote}" * bool(blockquote),
            ),
            (
                "stock",
                f"{head}<article><h1>{title}</h1>{body_html}{boilerplate}</article>",
                article,
            ),
            (
                "papers",
                f"<article><h1>{title}</h1>{body_html}{related_work}",
                f"{article}\nRelated work\n{prose(n, 30)}",
            ),
            (
                "mixed",
                f"<nav>Home</nav>{layouts[n % 3 == 0]}<footer>Bye</footer>",
                article,
            ),
        ]
    return host_pages


def test_extraction_uses_host_level_evidence(spark):
    host_pages = make_host_layout_pages()
    assert all(
        extract_heuristic_text(markup) != article
        for host, markup, article in host_pages
        if host in ("loud", "stock")
    )
    pages_df = pages(
        spark,
        [
            (n, f"http://{host}/{n}", markup)
            for n, (host, markup, _) in enumerate(host_pages)
        ],
    )
    assert rows(extract_main_text(pages_df), "page_id", "text") == [
        (n, page[2]) for n, page in enumerate(host_pages)
    ]


def classes_overlap(tokens: list[int], *class_pair: list[int]) -> bool:
    """Return whether any two occurrences, one per class, each span a token of the other."""
    positions = [
        [pos for pos, token in enumerate(tokens) if token in token_class]
        for token_class in class_pair
    ]
    occurrences = map(batched, positions, map(len, class_pair))
    return any(
        all(
            any(outer[0] < pos < outer[-1] for pos in inner)
            for outer, inner in permutations(pair)
        )
        for pair in product(*occurrences)
    )


def test_classes_match_occurrence_vector_reference(spark):
    host_pages = make_host_layout_pages()
    pages_df = pages(
        spark,
        [
            (n, f"http://{host}/{n}", markup)
            for n, (host, markup, _) in enumerate(host_pages)
        ],
    )
    actual = dict(rows(infer_templates(pages_df), "host", "classes"))
    for host in {page[0] for page in host_pages}:
        tokenized = [
            tokenize(markup) for page_host, markup, _ in host_pages if page_host == host
        ]
        tags = {token for page in tokenized for token, text, _ in page if not text}
        page_tokens, classes = [
            [token for token, _, _ in page] for page in tokenized
        ], defaultdict(list)
        for token in dict.fromkeys(token for tokens in page_tokens for token in tokens):
            classes[tuple(tokens.count(token) for tokens in page_tokens)].append(token)
        ranked = sorted(
            (
                (sum(map(bool, counts)), len(token_class), token_class)
                for counts, token_class in classes.items()
            ),
            reverse=True,
        )
        valid_classes = []
        for support, size, token_class in ranked:
            is_well_nested = not any(
                classes_overlap(tokens, token_class, accepted)
                for tokens in page_tokens
                for accepted in valid_classes
            )
            valid_classes += [token_class] * (
                support >= 5
                and size > 1
                and is_well_nested
                and not tags.isdisjoint(token_class)
            )
        assert actual[host] == valid_classes


def test_handles_edge_case_rows_and_host_with_duplicate_articles(spark):
    article = prose("copied", 50)
    long_text = prose("long", 200_000)
    edge_cases = [
        *(
            (
                n,
                f"http://copies.example/{n}",
                f"<nav>{n}</nav><article><h1>Head</h1><p>{article}",
            )
            for n in range(8)
        ),
        *[(8, "http://twice.example", "<p>twice")] * 2,
        (9, None, f"<p>{long_text}"),
        (10, "::", None),
        (None, "", ""),
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, edge_cases), "host", "classes", "text")
    )
    expected = [
        (None, ""),
        *((n, f"Head\n{article}") for n in range(8)),
        (8, "twice"),
        (8, "twice"),
        (9, long_text),
        (10, ""),
    ]
    assert rows(result, "page_id", "text") == expected
    assert_columns_preserved(result, "host", "classes")
    assert extract_main_text(pages(spark, [])).count() == 0


def test_query_matches_reference(spark, sample_dir):
    expected = []
    for page in read_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n".join(filter(None, blocks)),
                len(text),
            )
        )
    assert rows(template_html_extraction(spark, sample_dir)) == sorted(expected)
