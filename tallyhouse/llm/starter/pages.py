"""Synthetic web pages in varied layouts, each labelled with its article text."""

from __future__ import annotations

from html import escape

from tallyhouse.llm.page_tree import SECTION_KEYWORDS
from tallyhouse.llm.starter.prose import ProseGenerator

# Semantic HTML tags for each page section.
_SECTION_TAGS = {
    "article": ("article", "article", "main"),
    "menu": ("nav", "nav", "nav", "menu"),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}
_CONTROL_TEMPLATES = (
    "<label>{}</label><input>",
    "<button>{}</button>",
    "<select><option>{}</select>",
    "<textarea>{}</textarea>",
)
# Boilerplate that can appear inside an article. A nested header is content, as it holds the title.
_BOILERPLATE_SECTIONS = [
    section for section in SECTION_KEYWORDS if section not in ("article", "header")
]
# Layout-only class names that carry no information about an element's content.
_LAYOUT_CLASSES = "box col container grid inner page row section wrapper".split()


def generate_labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and main text."""
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(count)]


class _PageGenerator(ProseGenerator):
    def page(self) -> tuple[str, str]:
        # ``tidiness`` is the probability of using semantic tags; ``clutter`` scales boilerplate.
        self.tidiness = self.choice([0, 0.5, 1, 1])
        self.clutter = self.choice([0, 0.5, 1, 1, 1, 1.5])
        self.lines, has_article_markup = [], self.tidiness or self.chance(0.7)
        body = self.article(has_article_markup) if self.chance(0.92) else ""
        # Boilerplate in a bare element is distinguishable only if the article is marked up as one.
        unmarked_sections = ["stray"] if has_article_markup and body else []
        for _ in range(self.randint(0, 2)):
            before = ["menu", "advert"]
            after = ["sidebar", "teasers", "comments", "form"]
            body = self.wrapper(self.extras(before) + body + self.extras(after))
        top = self.extras(
            ["notice", "header", "menu", "advert", "sidebar", *unmarked_sections], 0.45
        )
        bottom = self.extras(
            [*unmarked_sections, "comments", "sidebar", "advert", "footer", "notice"],
            0.45,
        )
        return f"<html><body>{top}{body}{bottom}</body></html>", "\n".join(self.lines)

    def article(self, has_article_markup: bool) -> str:
        title = self.line("h1", 1) if self.chance(0.85) else ""
        if title and self.chance(0.15):
            article_header = f'<header class="{self.choice(SECTION_KEYWORDS["article"])}-header">{title}</header>'
            title = self.choice([self.part("header", title), article_header])
        sentence_counts = self.choice([[1], [1, 2, 4], [1, 3, 8, 20]])
        body = "".join(
            self.passage(sentence_counts) + self.extras(_BOILERPLATE_SECTIONS, 0.03)
            for _ in range(self.choice([1, 1, 2, 3, 5, 9]))
        )
        if not has_article_markup:
            return self.choice([title + body, self.wrapper(title + body)])
        if self.chance(0.15):
            body = self.named("article", body)
        return self.part("article", title + body)

    def passage(self, sentence_counts: list[int]) -> str:
        item_range = range(self.randint(1, 4))
        match self.randrange(22):
            case 0:
                tag = self.choice(["ul", "ol"])
                return (
                    f"<{tag}>{''.join(self.line('li', 1) for _ in item_range)}</{tag}>"
                )
            case 1:
                cells = (self.line("th", 1) + self.line("td", 1) for _ in item_range)
                rows = "".join(map("<tr>{}</tr>".format, cells))
                return f"<table>{self.choice([rows, f'<tbody>{rows}</tbody>'])}</table>"
            case 2:
                tag = self.choice(["blockquote", "section", "div"])
                return f"<{tag}>{''.join(self.passage(sentence_counts) for _ in item_range)}</{tag}>"
            case 3:
                return f"<figure><img src=x>{self.line('figcaption', 1)}</figure>"
            case 4:
                return f"<dl>{self.line('dt', 1)}{self.line('dd', 1)}</dl>"
            case 5 | 6:
                return self.line(self.choice(["h2", "h3", "h4"]), 1) + self.passage(
                    sentence_counts
                )
            case 7 | 8:
                return self.line(
                    self.choice(["div", "pre", "blockquote"]),
                    self.choice(sentence_counts),
                )
            case 9:
                return self.line("span", self.choice(sentence_counts)) + "<br>"
        return self.line("p", self.choice(sentence_counts))

    def line(self, tag: str, n_sentences: int) -> str:
        """Generate and record a line of article text. Return its HTML, which may contain a link."""
        self.lines.append(text := self.sentences(n_sentences))
        link_length = self.randint(1, 30) if self.chance(0.15) else 0
        hidden_html = (
            f"<span hidden>{self.words(3)}</span>" if self.chance(0.02) else ""
        )
        visible_html = (
            f"<a href=x>{escape(text[:link_length])}</a>{escape(text[link_length:])}"
        )
        return f"<{tag}>{visible_html}{hidden_html}</{tag}>"

    def extras(self, sections: list[str], probability: float = 0.3) -> str:
        selected = (
            section for section in sections if self.chance(probability * self.clutter)
        )
        return "".join(map(self.extra, selected))

    def extra(self, section: str) -> str:
        """Generate the HTML for a boilerplate section."""
        labels = (self.words(self.randint(1, 4)) for _ in range(self.randint(2, 6)))
        links = [f"<a href=x>{label}</a>" for label in labels]
        menu = self.choice([" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])
        heading = self.choice(
            ["", f"<h2>{self.words(2)}</h2>", f"<h3>{self.words(2)}</h3>"]
        )
        if self.chance(0.04):
            return f"<div hidden>{self.blurb()}</div>"
        match section:
            case "stray":
                return f"<div>{self.blurb()}</div>"
            case "menu" if not self.tidiness and self.chance(0.4):
                return f"<div>{menu}</div>"
            case "menu":
                return self.part(section, menu)
            case "header" if self.chance(0.25):
                return self.part(
                    section, f"<h1>{self.choice([links[0], self.name()])}</h1>{menu}"
                )
            case "form":
                controls = "".join(self.sample(_CONTROL_TEMPLATES, 2)).format(
                    self.words(2), self.name()
                )
                form = self.part(section, self.blurb() * self.chance(0.5) + controls)
                return controls if self.chance(0.3) else form
            case "comments" | "teasers":
                posts = (self.blurb() for _ in range(self.randint(1, 5)))
                template = self.choice(
                    ["{}", "<article>{}</article>", self.named(section, "{}")]
                )
                return self.part(
                    section, heading + "".join(map(template.format, posts))
                )
            case "sidebar" if self.chance(0.2):
                return self.part(section, f"<article>{heading}{self.blurb()}</article>")
            case "notice" | "advert" if self.chance(0.25):
                tag = self.choice(["p", "p", "span"])
                return f'<{tag} class="{self.choice(SECTION_KEYWORDS[section])}">{self.sentences(2)}</{tag}>'
        inner_html = self.choice(
            [self.blurb(), self.blurb(), heading + menu, self.blurb() + menu]
        )
        return self.part(section, inner_html)

    def blurb(self) -> str:
        text = self.sentences(self.choice([1, 1, 2, 3, 8]))
        return self.choice(
            [text, f"<p>{text}</p>", f"<p>{self.name()}</p><p>{text}</p>"]
        )

    def part(self, section: str, inner_html: str) -> str:
        if section in _SECTION_TAGS and self.chance(self.tidiness):
            tag = self.choice(_SECTION_TAGS[section])
            return f"<{tag}>{inner_html}</{tag}>"
        return self.named(section, inner_html)

    def named(self, section: str, inner_html: str) -> str:
        tag = self.choice(["div", "div", "section"])
        attribute = self.choice(["class", "id"])
        name = self.choice(
            SECTION_KEYWORDS[section]
        ) + f"-{self.choice(_LAYOUT_CLASSES)}" * self.chance(0.3)
        return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'

    def wrapper(self, inner_html: str) -> str:
        tag = self.choice(
            ["div"] * 6 + ["section", "form", "main" if self.tidiness else "center"]
        )
        class_name = self.choice([*_LAYOUT_CLASSES, "", "", "main", "sidebar-layout"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'
