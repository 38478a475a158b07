"""Generate labelled pages for training the main-text model when no annotated data is available.

In a labelled page, ``data-main-text="1"`` marks an element's content as main text, and ``"0"``
excludes a nested element. Pages with unambiguous markup are labelled automatically. Since those are
the easy cases, the data is augmented by rendering sampled paragraphs in many synthetic layouts: with and
without semantic tags and class names, and with ads, forms and comments in and around the article.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import sample_for_training
from nightledger.llm.page_blocks import LABEL_ATTRIBUTE, Page
from nightledger.sources.scratch import materialize_with_count

SAMPLE_PAGES = 100
NUM_LAYOUTS = 700

# The semantic tag and class names that sites typically use for each page section.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead top"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "notice": ("div", "cookie-notice consent-banner notice alert"),
    "advert": ("aside", "ad advert ad-slot sponsored promo"),
    "sidebar": ("aside", "sidebar widget related-posts more-stories rail"),
    "social": ("div", "share social-links newsletter subscribe-box"),
    "comments": ("section", "comments comment-list responses discussion"),
    "comment": ("article", "comment reply comment-body"),
    "footer": ("footer", "footer site-footer legal bottom"),
    "article": ("article", "article post story entry-content content post-body"),
    "column": ("main", "main content container wrapper"),
}
BOILERPLATE_PHRASES = {
    "notice": "We use cookies.",
    "advert": "Advertisement",
    "social": "Share this or subscribe",
    "comments": "Comments",
    "comment": "Reply",
    "footer": "© All rights reserved.",
}


def build_labelled_pages(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, num_layouts: int = NUM_LAYOUTS
) -> DataFrame:
    """Return labelled ``html``: auto-labelled sample pages plus about ``num_layouts`` synthetic ones.

    At most ``sample_pages`` pages are sampled. A page is auto-labelled if it has exactly one ``<article>``
    that starts with the headline and has no containers or classes inside. Pages without text contribute nothing.
    """
    sample = sample_for_training(
        pages.select("page_id", "html"), "page_id", sample_pages
    )
    sample, sample_size = materialize_with_count(
        sample.filter(F.isnotnull("html")).select("html").distinct()
    )

    article = F.regexp_extract("html", r"(?s)<article>(\s*<h1>.*?)</article>", 1)
    is_plain = (article != "") & ~article.rlike(
        r"<(?:aside|div|footer|form|nav|section)\b|<[^<>]*\b(?:class|id)="
    )
    auto_labelled = sample.filter(
        is_plain & (F.regexp_count("html", F.lit(r"<article\b")) == 1)
    ).select(
        F.replace(
            "html", F.lit("<article>"), F.lit(f'<article {LABEL_ATTRIBUTE}="1">')
        ).alias("html")
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for html in (html for batch in batches for html in batch["html"].to_pylist()):
            texts = [
                escape(block.text) for block in Page(html).blocks if not block.linked
            ]
            rng = Random(html)
            synthetic_pages = [
                _SyntheticLayout(texts, rng).page()
                for _ in range(-(-num_layouts // sample_size))
                if texts
            ]
            yield pa.record_batch({"html": pa.array(synthetic_pages, pa.string())})

    return auto_labelled.unionByName(sample.mapInArrow(generate_pages, "html string"))


class _SyntheticLayout:
    """Page generator that simulates one site with randomly chosen markup conventions."""

    def __init__(self, texts: Sequence[str], rng: Random):
        self._texts, self._random = texts, rng
        self._telling_tags, self._telling_names = rng.choice(
            [(1, 0), (1, 0.9), (0.5, 0.5), (0, 0.9), (0, 0)]
        )
        self._paragraph = rng.choices(
            ["<p>{}</p>", "<div>{}</div>", "{}<br><br>"], [8, 1, 1]
        )[0]

    def page(self) -> str:
        title_template = self._random.choice(
            ["<h1>{}</h1>", '<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<p>{}</p>"]
        )
        header = self._part(
            "header",
            title_template.format(self._words(3)) + self._maybe(0.5, self._menu()),
        )
        boxes = (0.3, self._box("notice")), (0.4, self._box("advert"))
        before_article = self._shuffled((0.6, header), (0.7, self._menu()), *boxes)
        sidebar = self._part(
            "sidebar",
            self._heading() + self._maybe(0.7, self._links()) + self._prose(0, 2),
        )
        after_article = self._shuffled(
            (0.5, self._comments()), (0.3, self._box("advert")), (0.3, self._form())
        )
        main_column = self._article() + after_article
        main_column = (
            self._part("column", main_column) if self._chance(0.6) else main_column
        )
        columns = [main_column, self._maybe(0.6, sidebar)][
            :: self._random.choice([1, -1])
        ]
        columns_template = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.1)
            else "{}{}"
        )
        footer = self._box("footer", self._maybe(0.4, self._links()))
        body = (
            before_article
            + columns_template.format(*columns)
            + self._maybe(0.9, footer)
            + self._maybe(0.2, self._box("notice"))
        )
        wrapper = self._random.choices(
            ["{}", '<div class="page">{}</div>', "<form>{}</form>"], [12, 7, 1]
        )[0]
        return f"<html><body>{wrapper.format(body)}</body></html>"

    def _article(self) -> str:
        headline_templates = [
            "<h1>{}</h1>",
            "<header><h1>{}</h1></header>",
            "<h2>{}</h2>",
            "",
        ]
        headline = self._random.choices(headline_templates, [14, 3, 2, 1])[0].format(
            self._words(10)
        )
        body = self._prose(1, 3)
        for _ in range(self._random.choice([0, 0, 1, 2, 4])):
            boxes = map(self._box, ["advert", "social", "sidebar", "notice"])
            hidden = f'<p hidden {LABEL_ATTRIBUTE}="0">{self._words(40)}</p>'
            boilerplate = self._random.choice([*boxes, self._form(), hidden])
            section_template = self._random.choice(
                ["{}", "{}", "{}", "<section>{}</section>"]
            )
            body += self._maybe(0.4, boilerplate) + section_template.format(
                self._maybe(0.7, self._inset()) + self._prose(0, 3)
            )
        if self._chance(0.25):
            body = self._part("article", body, tag="div")
        ending = self._shuffled(
            (0.15, self._comments()),
            (0.15, self._box("social")),
            (0.1, self._box("footer")),
        )
        if headline.startswith("<h1>") and self._chance(0.1):
            return headline.replace("<h1>", f'<h1 {LABEL_ATTRIBUTE}="1">') + self._part(
                "article", body + ending
            )
        return self._maybe(
            0.97,
            self._part(
                "article", self._maybe(0.1, self._menu()) + headline + body + ending
            ),
        )

    def _inset(self) -> str:
        items = [self._words(8) for _ in range(self._random.randint(2, 4))]
        return self._random.choice(
            [
                self._heading(),
                self._heading(),
                "<{0}>{1}</{0}>".format(
                    self._random.choice(["ul", "ol"]),
                    "".join(f"<li>{item}" for item in items),
                ),
                "<table>"
                + "".join(f"<tr><th>{self._words(2)}<td>{item}" for item in items)
                + "</table>",
                f"<dl><dt>{items[0]}<dd>{items[1]}</dl>",
                f"<blockquote>{self._prose(1, 1)}</blockquote>",
                f"<pre>{items[0]}</pre>",
                f"<figure><img><figcaption>{items[0]}</figcaption></figure>",
                f'<p>{items[0]} <a href="/">{items[1]}</a> {self._words(20)}</p>',
                f"<p>{self._words(12)} {self._random.choice(list(BOILERPLATE_PHRASES.values()))}</p>",
            ]
        )

    def _comments(self) -> str:
        author_template = self._random.choice(
            ["<b>{}</b>", '<a href="/">{}</a>', "<h4>{}</h4>", ""]
        )
        comment_template = self._part(
            "comment",
            self._random.choice(["{}", "{}", '<div class="content">{}</div>']),
        )
        reply_link = self._maybe(
            0.3, f'<a href="/">{BOILERPLATE_PHRASES["comment"]}</a>'
        )
        num_comments = self._random.randint(1, 5)
        comments = "".join(
            comment_template.format(
                author_template.format(self._words(2)) + self._prose(1, 2) + reply_link
            )
            for _ in range(num_comments)
        )
        heading = self._random.choice(
            ["", self._heading(), f"<h3>{BOILERPLATE_PHRASES['comments']}</h3>"]
        )
        return self._part(
            "comments", heading + (comments if self._chance(0.8) else self._prose(1, 5))
        )

    def _form(self) -> str:
        return f'<form {LABEL_ATTRIBUTE}="0">{self._prose(0, 1)}<label>{self._words(3)}</label><input></form>'

    def _box(self, section: str, extra_html: str = "") -> str:
        text = self._maybe(
            0.4, BOILERPLATE_PHRASES.get(section, "") + " "
        ) + self._words(40)
        text += self._maybe(0.3, f' <a href="/">{self._words(3)}</a>')
        if not extra_html and self._chance(0.2 * self._telling_names):
            return f'<p class="{PAGE_SECTIONS[section][1].split()[0]}" {LABEL_ATTRIBUTE}="0">{text}</p>'
        return self._part(
            section, self._random.choice(["{}", "<p>{}</p>"]).format(text) + extra_html
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self) -> str:
        links = [
            f'<a href="/">{self._words(4)}</a>'
            for _ in range(self._random.randint(2, 5))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def _part(self, section: str, inner_html: str, tag: str = "") -> str:
        semantic_tag, class_names = PAGE_SECTIONS[section]
        tag = tag or (semantic_tag if self._chance(self._telling_tags) else "div")
        class_name = self._maybe(
            self._telling_names, self._random.choice(class_names.split())
        )
        class_name = class_name or self._maybe(
            0.8 * (tag == "div"), f"x{self._random.randrange(1000)}"
        )
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{int(section == "article")}">{inner_html}</{tag}>'

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.randint(2, 4), self._words(6))

    def _prose(self, min_paragraphs: int, max_paragraphs: int) -> str:
        texts = self._random.choices(
            self._texts, k=self._random.randint(min_paragraphs, max_paragraphs)
        )
        return "".join(map(self._paragraph.format, texts))

    def _words(self, max_words: int) -> str:
        num_words = self._random.randint(1, max_words)
        return " ".join(
            self._random.choice(self._texts).split(" ", num_words)[:num_words]
        )

    def _shuffled(self, *fragments: tuple[float, str]) -> str:
        return "".join(
            self._maybe(*fragment)
            for fragment in self._random.sample(fragments, len(fragments))
        )

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
