"""Generate a small table of synthetic pages for training the extractor when no labelled data is available.

The pages combine common layouts in three markup styles: semantic tags, descriptive class names and
uninformative names. Some names are misleading in either direction, so the tree learns to weigh them against
text features. Only page structure matters, so all words are numbered placeholders.
"""

from collections.abc import Callable
from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STYLES = ("semantic", "named", "anonymous")

# Names that contain a boilerplate keyword. They are used for both boilerplate and article content.
_AMBIGUOUS_NAMES = (
    "share-this",
    "social-change",
    "promo-week",
    "related-work",
    "search-results",
)


def generate_example_pages(
    spark: SparkSession, num_pages: int = 1800, seed: int = 0
) -> DataFrame:
    """Return a DataFrame with each page's ``html`` and its main ``text``, one block per line."""
    rng = Random(seed)
    rows = [
        _PageGenerator(rng, _STYLES[i % len(_STYLES)]).page() for i in range(num_pages)
    ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), ["html", "text"])
    )


class _PageGenerator:
    def __init__(self, draw: Random, style: str):
        self._draw, self._style = draw, style
        self._fillers, self._main_text = count(), []
        self._paragraph_tag = "p" if draw.random() < 0.85 else "div"
        self._longest_aside = 40 if style == "anonymous" else 120

    def page(self) -> tuple[str, str]:
        if self._draw.random() < 0.04:
            return self._kept(1, self._draw.choice([5, 200])), self._main_text[0]
        boilerplate_prob = self._draw.choice([0, 0.3, 0.6, 0.6, 0.9])
        before = self._some(
            boilerplate_prob, self._notice, self._masthead, self._menu, self._advert
        )
        article = self._story() if self._draw.random() < 0.95 else ""
        after = (
            self._some(boilerplate_prob, self._teasers)
            if len(self._main_text) > 3
            else ""
        )
        after += self._some(
            boilerplate_prob, self._comments, self._sidebar, self._form, self._footer
        )
        template = self._draw.choice(
            ["{}{}{}", "{}<div>{}</div>{}", "{}<main>{}</main>{}", "<div>{}{}{}</div>"]
        )
        return (
            f"<html><body>{template.format(before, article, after)}</body></html>",
            "\n".join(self._main_text),
        )

    def _story(self) -> str:
        headline = f"<h1>{self._kept(1, 14)}</h1>" if self._draw.random() < 0.9 else ""
        has_container = self._draw.random() < 0.8
        has_article_markup = has_container and self._style != "anonymous"
        if has_article_markup and self._draw.random() < 0.3:
            extras = self._some(
                0.6,
                lambda: f"<p>{self._kept(10, 50)}</p>",
                lambda: f"<p>{self._words(1, 8)}</p>",
            )
            headline = self._box("header", "entry-header", headline + extras)
        parts = [
            self._part(has_article_markup)
            for _ in range(self._draw.choice([1, 2, 3, 4, 6, 8, 12]))
        ]
        if self._style != "anonymous":
            boilerplate = self._some(
                0.15, self._advert, self._sidebar, self._form, self._comments
            )
            parts.insert(self._draw.randint(1, len(parts)), boilerplate)
        parts.insert(
            self._draw.randint(1, len(parts)),
            self._some(0.2, self._doubtful_furniture, self._pointer),
        )
        if self._draw.random() < 0.15:
            parts.append(self._links(1, 8))
        template = self._draw.choice(
            ["{}{}{}"] * 5
            + ["{}<div>{}{}</div>"] * 2
            + ["<div>{}{}</div><div>{}</div>"]
        )
        if self._draw.random() < 0.3:
            template = template.replace(
                "<div>", f'<div class="{self._draw.choice(_AMBIGUOUS_NAMES)}">'
            )
        content = template.format(headline, parts[0], "".join(parts[1:]))
        return self._box("article", "story-body", content) if has_container else content

    def _part(self, has_article_markup: bool) -> str:
        kind = self._draw.choice(
            ["p"] * 6
            + ["short"] * 4
            + ["linked"] * 2
            + ["h2", "ul", "blockquote", "section"]
        )
        if kind == "section":
            heading = (
                f"<h2>{self._kept(1, 6)}</h2>" if self._draw.random() < 0.8 else ""
            )
            heading = (
                f"<header>{heading}</header>"
                if has_article_markup and self._draw.random() < 0.3
                else heading
            )
            body = f"<p>{self._kept(10, 90)}</p>" + self._some(
                0.5, lambda: self._part(has_article_markup)
            )
            return f'<section id="{self._draw.choice([*_AMBIGUOUS_NAMES, "one", "two"])}">{heading}{body}</section>'
        if kind == "ul":
            return (
                "<ul>"
                + "".join(f"<li>{self._kept(1, 15)}</li>" for _ in range(3))
                + "</ul>"
            )
        if kind == "linked":
            prefix = self._words(1, self._draw.choice([3, 30]))
            link_text = self._words(1, 9)
            suffix = self._draw.choice([".", f" {self._words(1, 20)}."])
            self._main_text.append(f"{prefix} {link_text}{suffix}")
            return f'<p>{prefix} <a href="/">{link_text}</a>{suffix}</p>'
        tag = self._paragraph_tag if kind in ("p", "short") else kind
        return f"<{tag}>{self._kept(1, 9) if kind in ('short', 'h2') else self._kept(10, 120)}</{tag}>"

    def _doubtful_furniture(self) -> str:
        content = self._draw.choice(
            [
                self._words(1, 8),
                self._links(1, 8),
                self._words(1, 3) + self._links(1, 2),
            ]
        )
        return f'<div class="{self._draw.choice(_AMBIGUOUS_NAMES)}">{content}</div>'

    def _pointer(self) -> str:
        """Generate a link to a related article, or a list of such links under a short title."""
        titled_list = f"<div>{self._words(1, 3)}</div>{self._links(3, 10)}"
        return self._draw.choice(
            [
                self._maybe_paragraph(f"{self._words(1, 2)}: {self._link(5, 12)}"),
                titled_list,
            ]
        )

    def _notice(self) -> str:
        notice = self._maybe_paragraph(
            f"{self._words(8, self._longest_aside)} {self._link(1, 3)}"
        )
        return (
            self._box("dialog", "cookie-notice", notice)
            if self._draw.random() < 0.6
            else notice
        )

    def _masthead(self) -> str:
        site_name = self._draw.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
            self._maybe_link(1, 3)
        )
        return self._box(
            "header", "masthead", site_name + self._maybe_paragraph(self._words(2, 8))
        )

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(1, 2))

    def _advert(self) -> str:
        return self._box("aside", "ad", self._maybe_link(3, 20))

    def _sidebar(self) -> str:
        about = f"<p>{self._text(10, 40)}</p>" if self._draw.random() < 0.4 else ""
        return self._box(
            "aside",
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{about}{self._links(3, 10)}",
        )

    def _teasers(self) -> str:
        teasers = (
            f"<h3>{self._link(3, 10)}</h3><p>{self._text(5, 20)}</p>"
            for _ in range(self._draw.randint(1, 2))
        )
        return "".join(self._box("article", "post", teaser) for teaser in teasers)

    def _comments(self) -> str:
        posts = [
            f"<div><div>{self._link(1, 2)} {self._words(1, 4)}</div><p>{self._text(3, self._longest_aside)}</p></div>"
            for _ in range(self._draw.randint(1, 3))
        ]
        return self._box(
            "aside", "comments", f"<h3>{self._words(1, 2)}</h3>{''.join(posts)}"
        )

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 20)}</p><label>{self._words(1, 3)}</label><input></form>"

    def _footer(self) -> str:
        links = self._links(1, 3) if self._draw.random() < 0.6 else ""
        return self._box(
            "footer", "footer", links + self._maybe_paragraph(self._text(3, 25))
        )

    def _box(self, tag: str, class_name: str, content: str) -> str:
        if self._style == "semantic":
            return f"<{tag}>{content}</{tag}>"
        is_descriptive = self._style == "named" and (
            tag in ("article", "header", "aside") or self._draw.random() < 0.7
        )
        fallback_name = (
            self._draw.choice(_AMBIGUOUS_NAMES)
            if tag != "article" and self._draw.random() < 0.3
            else "x"
        )
        return f'<div class="{class_name if is_descriptive else fallback_name}">{content}</div>'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder() for builder in builders if self._draw.random() < probability
        )

    def _maybe_paragraph(self, content: str) -> str:
        return self._draw.choice(["<p>{}</p>", "<div>{}</div>"]).format(content)

    def _maybe_link(self, min_words: int, max_words: int) -> str:
        return self._draw.choice([self._text, self._link])(min_words, max_words)

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._draw.randint(2, 6))
        ]
        return self._draw.choice(
            [f"<div>{' | '.join(links)}</div>", f"<ul><li>{'<li>'.join(links)}</ul>"]
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._text(min_words, max_words))
        return self._main_text[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._draw.choice([".", ".", ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._fillers)}"
            for _ in range(self._draw.randint(min_words, max_words))
        )
