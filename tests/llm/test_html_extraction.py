"""Tests for wrapper induction and article extraction. All sites are synthetic."""

from __future__ import annotations

import html
import re
from random import Random
from string import ascii_lowercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oreline.llm import queries
from oreline.llm.html_extraction import extract_main_text, infer_wrappers
from oreline.llm.html_tokens import parse_page
from oreline.llm.main_text import ArticleReader
from oreline.llm.wrappers import Term, Wrapper, decode, encode, match
from oreline.session import create_local_df
from tests.llm.corpus import collect_sorted_by_id, generate_prose

# Templates range from semantic HTML to unlabelled markup. Only the title and the body belong to the article.
TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><h1>{title}</h1>{body}<aside>{other}</aside>"
        "<form><p>{other}</p></form></article><section id=comments>{articles}</section></main><footer>{other}</footer>"
    ),
    "named": (
        "<div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=cookie-notice>{other}</div>"
        "<div class='post post-{number}'><h1>{title}</h1><div class=entry>{body}<div class=ad>{other}</div></div>"
        "<div class=comments>{boxes}</div></div><div id=sidebar><p>{other}</p></div></div>"
    ),
    "opaque": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{body}<div class=c>{fixed}</div><ul>{menu}</ul></div>"
        "<div class=d>{boxes}</div><div class=e><p>{fixed}</p></div>"
    ),
    "anonymous": "<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{body}</div><div>{fixed}</div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}<tr><td>{fixed}</table></form>",
    "sections": "<div>{menu}</div><div id=story><h1>{title}</h1>{sections}</div><div>{fixed}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1>{bare}</div><div><h3>More</h3>{boxes}</div><p>{fixed}</p>",
    "inner": "<article><header><h1>{title}</h1>{other}</header>{body}<div class=z>{boxes}</div></article>",
    "nested": "<article><h1>{title}</h1><div class=y>{body}</div><div class=z><h3>Said</h3>{boxes}</div></article>",
    "flat": "{menu}<h1>{title}</h1>{body}<div>{fixed}</div>",
}


def generate_page(template, random, page_number):
    title = generate_prose(random, 1)[:30].strip()
    paragraphs = [generate_prose(random, 2) for _ in range(random.randint(1, 7))]
    comments = [generate_prose(random, 1) for _ in range(random.randrange(12))]
    markup = template.format(
        number=page_number,
        title=title,
        body="".join(
            f"<p>{paragraph}" + random.choice(["</p>", ""]) for paragraph in paragraphs
        ),
        sections="".join(
            f"<section><p>{paragraph}</section>" for paragraph in paragraphs
        ),
        bare="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
        menu="".join(
            f"<li><a href='/{n}'>{generate_prose(random, 1)}</a>"
            for n in range(random.randint(1, 9))
        )
        + "</li>",
        articles="".join(
            f"<article><p>{comment}</p></article>" for comment in comments
        ),
        boxes="".join(
            f"<div class=r><b>Reader</b><p>{comment}</p></div>" for comment in comments
        ),
        other=generate_prose(random, 1),
        fixed=generate_prose(Random(0), 15),
    )
    return markup, " ".join(" ".join([title, *paragraphs]).split())


def learn_wrapper(*markups, max_terms=100):
    wrapper = Wrapper(max_terms)
    for markup in markups:
        wrapper.learn(Term.of(parse_page(markup)))
    return wrapper


def extract_single_page(markup):
    return " ".join(ArticleReader(learn_wrapper(markup).root).read(parse_page(markup)))


def make_pages_df(spark, **sites):
    cases = [
        (f"https://{host}.example/", markup)
        for host, pages in sites.items()
        for markup, _ in pages
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)]
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def count_extraction_errors(spark, wrappers=None, **sites):
    expected_texts = [text for pages in sites.values() for _, text in pages]
    extracted_rows = collect_sorted_by_id(
        extract_main_text(make_pages_df(spark, **sites), wrappers), "page_id"
    )
    return sum(
        row["text"] != text
        for row, text in zip(extracted_rows, expected_texts, strict=True)
    )


def test_generalises_mismatches_to_text_slots_and_optional_or_repeated_terms():
    wrapper = learn_wrapper(
        "<h1>A</h1><dl><dt>a<dd>b</dl>",
        "<h1>B</h1><h2>C</h2><dl><dt>c<dd>d<dt>e<dd>f</dl><p>g<p>h",
    )
    assert str(wrapper.root) == (
        "<body><h1>#text</>(<h2>#text</>)?<dl>((<dt>#text</>)?(<dd>#text</>)?)+</>(<p>#text</>)*</>"
    )
    assert match(
        wrapper.root, parse_page("<h1>C</h1><dl><dt>a<dd>b<dd>c</dl><p>d<p>e<p>f"), {}
    )
    assert not match(wrapper.root, parse_page("<p>d<h1>C</h1>"), {})


TOKENS = "<div>|</div>|<p>|</p>|<li>|<ul>|<h1>|<td>|<a>|</a>|<div class=x>|<nav>|<article>|<header>|x|<|&".split(
    "|"
)
TAG_SOUP = st.lists(st.sampled_from(TOKENS), max_size=40)


@settings(max_examples=300)
@given(st.lists(TAG_SOUP.map("".join), min_size=2, max_size=6))
def test_merged_wrappers_match_all_training_pages(markups):
    wrapper = learn_wrapper(*markups[::2], max_terms=10_000)
    wrapper.learn(decode(encode(learn_wrapper(*markups[1::2], max_terms=10_000).root)))
    for markup in markups:
        assert match(wrapper.root, parse_page(markup), {})
        ArticleReader(wrapper.root).read(parse_page(markup))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b>c<br>d &amp;amp; &#233;&#x41;&nbsp;\n e", "abc d &amp; éA e"),
        (
            "<title>t</title><script>x='</p><p>'</script><p title='>'>1 < 2<!-- <p>no --><style>p{}</style>",
            "1 < 2",
        ),
        (
            "<p>a<span class=ad><span>b</span>c</span> d<span hidden>e</span><svg/> f<p unfinished='",
            "a d f",
        ),
        ("<nav>menu</nav><article></article><footer>small print</footer>", ""),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<p>word</p>" * 50_000, " ".join(["word"] * 50_000)),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_single_page(markup) == text


@pytest.mark.parametrize("depth", [3, 78, 79, 80, 200, 5000])
def test_respects_element_roles_and_end_tags_at_any_nesting_depth(depth):
    inner_html = "<p>two</p><div class=ad><div>advert</div>more</div><nav>menu</nav><form>sign up</form><p>three</p>"
    article = f"<article><p>one</p>{'<div>' * depth}{inner_html}{'</div>' * depth}<p>four</p></article>"
    assert (
        extract_single_page(f"<div>{article}<p>outside</p></div>")
        == "one two three four"
    )
    assert (
        extract_single_page(f"{'<div>' * depth}{article}<p>outside</p>")
        == "one two three four"
    )
    assert extract_single_page("<article>" + "<div>word" * depth) == " ".join(
        ["word"] * depth
    )
    assert extract_single_page("<form><article>" * depth + inner_html) == "two three"


def test_extracts_full_article_when_page_exceeds_max_terms():
    markup = "<nav>menu</nav><article><p>one<ul><li>two</ul></article>"
    assert ArticleReader(learn_wrapper(markup, max_terms=2).root).read(
        parse_page(markup)
    ) == ["one", "two"]


def test_extracts_articles_from_all_templates(spark, any_size):
    random = Random(16)
    sites = [
        (f"https://{host}.example/", template) for host, template in TEMPLATES.items()
    ]
    cases = [
        (url, *generate_page(template, random, page_number))
        for url, template in sites
        for page_number in range(20)
    ]
    cases += [
        ("http://copies.example/", *generate_page(TEMPLATES["named"], random, 1))
    ] * 70
    cases += [(None, None, ""), ("", "", ""), ("not a url", "<p>alone", "alone")]
    rows = [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)]
    pages_df = create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)
    conflicting_columns = dict.fromkeys(["host", "wrapper", "text"], F.lit(1))
    extracted_rows = collect_sorted_by_id(
        extract_main_text(pages_df.withColumns(conflicting_columns)), "page_id"
    )
    assert {
        row["url"]
        for row, case in zip(extracted_rows, cases, strict=True)
        if row["text"] != case[2]
    } == set()


@pytest.mark.parametrize(
    ("template", "pages_per_name"),
    [
        (TEMPLATES["opaque"] + "<div id=box-SLUG><a href=/>top</a></div>", 1),
        (f"<div id=SLUG>{TEMPLATES['opaque']}</div>", 2),
    ],
    ids=["beside", "around"],
)
def test_handles_page_specific_element_ids_on_small_and_large_hosts(
    spark, template, pages_per_name
):
    random = Random(17)
    slugs = ["".join(random.choices(ascii_lowercase, k=9)) for _ in range(5000)]
    pages = [
        generate_page(template.replace("SLUG", slugs[n // pages_per_name]), random, n)
        for n in range(5000)
    ]
    assert count_extraction_errors(spark, small=pages[:20], large=pages) == 0


def test_learns_all_layouts_of_a_host(spark):
    random = Random(18)
    class_names = ["".join(random.choices(ascii_lowercase, k=9)) for _ in range(200)]
    pages = [
        generate_page(f"<div class={name}>{TEMPLATES['opaque']}</div>", random, n)
        for name in class_names
        for n in range(8)
    ]
    assert count_extraction_errors(spark, site=pages) == 0


def test_applies_host_wrapper_to_page_with_unseen_element(spark):
    random = Random(19)
    wrappers = infer_wrappers(
        make_pages_df(
            spark,
            site=[generate_page(TEMPLATES["opaque"], random, n) for n in range(20)],
        )
    )
    new_page = generate_page(TEMPLATES["opaque"] + "<figure>new</figure>", random, 20)
    unseen_host_pages = [
        generate_page(TEMPLATES["named"], random, 0),
        ("<p>one<p>two<div>x</div>", "one two x"),
    ]
    assert (
        count_extraction_errors(
            spark, wrappers, site=[new_page], other=unseen_host_pages
        )
        == 0
    )


def test_duplicate_articles_keep_lists_and_blocks_with_css_classes(spark):
    random, sites = Random(20), {}
    template = "<article><h1>{title}</h1>{body}BLOCK<div class=c>Like us</div></article><div class=d>Seen STAMP</div>"
    for tag, block in {
        "ul": "<ul><li>{}</ul>",
        "ol": "<ol><li>{}</ol>",
        "p": "<p class=tip>{}</p>",
    }.items():
        plain_pages = [
            generate_page(template.replace("BLOCK", ""), random, n) for n in range(40)
        ]
        pages_with_block = []
        for item in ("Stir well", "Serve cold", "Add salt"):
            markup, text = generate_page(
                template.replace("BLOCK", block.format(item)), random, 0
            )
            pages_with_block.append((markup, f"{text} {item}"))
        sites[f"few-{tag}"] = plain_pages + [(markup, f"{text} {item}")] * 10
        sites[f"many-{tag}"] = (
            plain_pages + pages_with_block + pages_with_block[:1] * 60
        )
        sites[f"stamped-{tag}"] = plain_pages + [
            (markup.replace("STAMP", str(n)), f"{text} {item}") for n in range(10)
        ]
    assert count_extraction_errors(spark, **sites) == 0


def test_removes_boilerplate_when_most_pages_are_near_duplicates(spark):
    random = Random(22)
    pages = [generate_page(TEMPLATES["opaque"], random, n) for n in range(30)]
    markup, text = pages[0]
    assert (
        count_extraction_errors(
            spark,
            site=pages + [(f"{markup}<figure>{n}</figure>", text) for n in range(200)],
        )
        == 0
    )


def test_keeps_content_list_where_other_pages_have_links_or_boilerplate(spark):
    random, sites = Random(21), {}
    template = "<article><h1>{title}</h1>{body}<ul>ITEMS</ul></article>"
    markup, text = generate_page(
        template.replace("ITEMS", "<li>Stir well<li>Serve cold"), random, 0
    )
    for host, items in {"links": "{menu}", "wording": "<li>{fixed}"}.items():
        sites[host] = [
            generate_page(template.replace("ITEMS", items), random, n)
            for n in range(20)
        ]
        sites[host].append((markup, f"{text} Stir well Serve cold"))
    assert count_extraction_errors(spark, **sites) == 0


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            create_local_df(spark, [], "page_id long, url string, html string")
        ).count()
        == 0
    )


def test_page_text_report_extracts_articles_from_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_by_id(queries.read(spark, data_dir, "pages"), "page_id")
    for page, row in zip(
        pages,
        collect_sorted_by_id(queries.page_text_report(spark, data_dir), "page_id"),
        strict=True,
    ):
        article = re.search("(?s)<article>.*</article>", page["html"])[0]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        assert row["n_chars"] == len(row["text"])
