"""Synthetic labelled pages in common layouts, to supplement the content model's training data.

Labels from a crawl only cover pages that mark up their article. These pages also cover containers
with descriptive or meaningless names, boilerplate inside the article, section anchors that look
like boilerplate names, and pages with no article. The words are placeholders, as no feature
depends on their meaning.
"""

from random import Random

NAMING_STYLES = ("semantic", "named", "meaningless")

# The semantic tag and common class names for each page component.
_PAGE_COMPONENTS = {
    "header": ("header", ["header", "site-header", "masthead"]),
    "menu": ("nav", ["nav", "main-menu", "breadcrumbs"]),
    "notice": ("div", ["cookie-notice", "consent", "alert"]),
    "advert": ("aside", ["ad", "advert", "sponsored-content", "promo"]),
    "links": ("aside", ["related", "share", "post-tags"]),
    "sidebar": ("aside", ["sidebar", "widgets"]),
    "comments": ("section", ["comments", "discussion"]),
    "footer": ("footer", ["footer", "site-footer"]),
    "main": ("main", ["main", "content", "container"]),
    "article": ("article", ["post", "story", "entry"]),
    "text": ("div", ["entry-content", "article-body"]),
    "wrapper": ("div", ["page", "row", "layout has-sidebar"]),
}

# Boilerplate keywords that also occur in ordinary section headings.
_TOPICS = [
    "advertising",
    "bottom",
    "cookie",
    "legal",
    "menu",
    "related",
    "search",
    "social",
]

# Article section templates, formatted with the section's attributes and blocks.
_SECTION_TEMPLATES = ["{1}"] * 3 + [
    "<section{}>{}</section>",
    "<div class=b{}>{}</div>",
    "<div class=b{}><div>{}</div></div>",
]

# Component templates for pages without meaningful class names.
_CONTAINER_TEMPLATES = ['<div class="x{0}">{1}</div>'] * 2 + [
    "<div>{1}</div>",
    "<table><tr><td>{1}</table>",
]


def made_up_page(seed: int, naming: str | None = None) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text.

    If `naming` is omitted, consecutive seeds cycle through `NAMING_STYLES`.
    """
    generator = _LayoutGenerator(
        Random(seed), naming or NAMING_STYLES[seed % len(NAMING_STYLES)]
    )
    return generator.page(), "\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, rng: Random, naming: str):
        self.random = rng
        self.naming = naming
        self.box = rng.choice(_CONTAINER_TEMPLATES)
        self.main_text: list[str] = []

    def page(self) -> str:
        title = self._words(2, 12)
        site = self._words(1, 2)
        logo = self.random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        tagline = self._maybe(0.5, f"<p>{self._words(3, 20)}</p>")
        header = self._part(
            "header", logo.format(site) + tagline + self._maybe(0.5, self._menu())
        )
        top = self._some(
            self._plain("notice"), header, self._menu(), self._plain("advert")
        )
        if self.naming != "meaningless" and self.random.random() < 0.15:
            components = (
                header,
                self._sidebar(),
                self._part("comments", self._entries()),
                self._footer(),
            )
            body = self._some(self._menu(), self._part("article", ""), *components)
            return f"<title>{site}</title><body>{body}</body>"
        middle = [
            self._maybe_within("main", self._article(title)),
            self._maybe(0.6, self._sidebar()),
        ]
        self.random.shuffle(middle)
        bottom = self._some(self._plain("advert"), self._form()) + self._maybe(
            0.9, self._footer()
        )
        body = top + self._maybe_within("wrapper", "".join(middle)) + bottom
        page_title = self.random.choice([title, f"{title} | {site}", site, ""])
        return f"<title>{page_title}</title><body>{self._maybe_within('wrapper', body)}</body>"

    def _article(self, title: str) -> str:
        headline = ""
        if self.random.random() < 0.85:
            headline = self._content(self.random.choice(["h1", "h1", "h2"]), title)
            if self.random.random() < 0.25:
                headline = self._part("header", headline)
        text = self._maybe_within("text", self._text())
        boilerplate = self._some(self._part("links", self._links()), self._form())
        boilerplate += self._maybe(0.6, self._comments())
        if self.random.random() < 0.15:
            return headline + self._part("article", text) + boilerplate
        if self.random.random() < 0.3:
            return self._part("article", headline + text + boilerplate)
        return self._part("article", headline + text) + boilerplate

    def _text(self) -> str:
        tag = self.random.choice(["p", "p", "p", "p", "div", ""])
        template = self.random.choice(_SECTION_TEMPLATES)
        sections = []
        for i in range(self.random.choice([1, 1, 1, 2, 4])):
            topic = self.random.choice(_TOPICS)
            section_attrs, heading_attrs = (
                self._maybe(0.4 * bool(i), f' id="{topic}-issues"') for _ in "ab"
            )
            blocks = (
                [self._content("h2", f"{topic} {self._words(1, 7)}", heading_attrs)]
                if i
                else []
            )
            for _ in range(self.random.choice([1, 2, 3, 5, 9])):
                blocks.append(
                    self._content(tag, self._words(1, self.random.choice([6, 40, 120])))
                )
                if self.random.random() < 0.25:
                    blocks.append(self._insert())
            sections.append(template.format(section_attrs, "".join(blocks)))
        return "".join(sections)

    def _insert(self) -> str:
        """Generate a content or boilerplate element to place between two paragraphs."""

        def generate_elements(tag: str, max_words: int) -> str:
            count = self.random.randint(2, 4)
            return "".join(
                self._content(tag, self._words(1, max_words)) for _ in range(count)
            )

        match self.random.randrange(9):
            case 0:
                return f"<ul>{generate_elements('li', 15)}</ul>"
            case 1:
                return f"<table><tr>{generate_elements('th', 2)}</tr><tr>{generate_elements('td', 4)}</tr></table>"
            case 2:
                return (
                    f"<blockquote>{self._content('p', self._words(4, 40))}</blockquote>"
                )
            case 3:
                return self._content(
                    self.random.choice(["pre", "blockquote", "h3"]), self._words(2, 20)
                )
            case 4:
                return self._part("links", self._links())
            case 5:
                return self._form()
            case 6:
                items = (
                    f"<li>{self._content('', self._words(1, 4))}<ul>{generate_elements('li', 9)}</ul>"
                    for _ in "ab"
                )
                return f"<ol>{''.join(items)}</ol>"
        if self.naming == "meaningless":
            return self._part("advert", f"<a>{self._words(2, 15)}</a>")
        inline_ad = f'<ins class="ad">{self._words(2, 20)}</ins><br>'
        return self._maybe(0.4, inline_ad) or self._plain("advert")

    def _content(self, tag: str, text: str, attributes: str = "") -> str:
        self.main_text.append(text)
        first, _, rest = text.partition(" ")
        inner_html = (
            f"<a>{first}</a> {rest}" if rest and self.random.random() < 0.2 else text
        )
        inner_html += self._maybe(
            0.03, f' <span class="advert">{self._words(2, 9)}</span>'
        )
        return (
            f"<{tag}{attributes}>{inner_html}</{tag}>" if tag else f"{inner_html}<br>"
        )

    def _comments(self) -> str:
        has_byline = self.naming == "meaningless" or self.random.random() < 0.6
        inner_html = self._entries(has_byline) + self._maybe(0.3, self._form())
        if self.naming == "semantic" and has_byline and self.random.random() < 0.5:
            return f"<section>{inner_html}</section>"
        return self._part("comments", inner_html)

    def _entries(self, has_byline: bool = False) -> str:
        tag = self.random.choice(
            ["div", "li", "article" if self.naming == "semantic" else "div"]
        )
        byline = (
            self.random.choice(["<div>{}</div>", "<a>{}</a>", "<p><b>{}</b></p>"])
            * has_byline
        )
        template = f'<{tag} class="c">{{}}<p>{{}}</p></{tag}>'
        comments = "".join(
            template.format(byline.format(self._words(1, 3)), self._words(3, 120))
            for _ in range(self.random.choice([1, 2, 3, 5, 9]))
        )
        return self._heading() + (f"<ol>{comments}</ol>" if tag == "li" else comments)

    def _sidebar(self) -> str:
        about = f"{self._heading()}<p>{self._words(8, 70)}</p>"
        teasers = "".join(
            f"<div><h4><a>{self._words(3, 8)}</a></h4><p>{self._words(8, 30)}</p></div>"
            for _ in "ab"
        )
        return self._part(
            "sidebar", self._some(about, teasers) + self._maybe(0.7, self._links())
        )

    def _footer(self) -> str:
        text = self.random.choice(["{}", "<p>{}</p>"]).format(self._words(3, 50))
        return self._part("footer", text + self._maybe(0.5, self._links()))

    def _form(self) -> str:
        return f"<form><p>{self._words(3, 20)}</p><label>{self._words(1, 2)}</label><input></form>"

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self) -> str:
        max_words = self.random.choice([1, 2, 9])
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self.random.randint(2, 5))
        ]
        if self.random.random() < 0.4:
            return " | ".join(links)
        return f"{self._heading()}<ul><li>{'<li>'.join(links)}</ul>"

    def _heading(self) -> str:
        return self._maybe(0.4, f"<h3>{self._words(1, 2)}</h3>")

    def _plain(self, component: str) -> str:
        template = self.random.choice(["{}", "<p>{}</p>", "{} <a>more</a>"])
        return self._part(component, template.format(self._words(2, 40)))

    def _part(self, component: str, inner_html: str) -> str:
        tag, class_names = _PAGE_COMPONENTS[component]
        if self.naming == "semantic" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        if self.naming == "meaningless":
            return self.box.format(self.random.randrange(1000), inner_html)
        attr_template = self.random.choice(
            ['class="{}"'] * 6 + ['id="{}"', 'id="our-{}"']
        )
        return f"<div {attr_template.format(self.random.choice(class_names))}>{inner_html}</div>"

    def _maybe_within(self, component: str, inner_html: str) -> str:
        return self._maybe(0.5, self._part(component, inner_html)) or inner_html

    def _maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def _some(self, *components: str) -> str:
        return "".join(self._maybe(0.5, component) for component in components)

    def _words(self, min_words: int, max_words: int) -> str:
        count = self.random.randint(min_words, max_words)
        return " ".join(f"w{self.random.randrange(10_000)}" for _ in range(count))
