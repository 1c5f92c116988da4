"""Synthetic training pages in common web layouts, with known main text.

Crawled pages provide labels only for layouts whose markup identifies the article. Synthetic pages also render the same
components as plain `div`s with descriptive or meaningless names, so that the model learns to rely on structure.
"""

from __future__ import annotations

from random import Random

# Main text words repeat one letter and all other words another. No feature uses letters, so the label does not leak.
MAIN_LETTER, _OTHER_LETTER = "m", "o"


class _PageGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        # This page's probabilities of using a semantic tag and of using a descriptive class or id.
        self.proper, self.telling = self.random.choice(
            [(1, 0.5), (0.5, 0.5), (0, 1), (0, 0.5), (0, 0), (1, 0)]
        )

    def words(self, min_words: int, max_words: int, letter: str = _OTHER_LETTER) -> str:
        count = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(letter * self.random.randint(2, 8) for _ in range(count))

    def maybe(self, probability: float, markup: str) -> str:
        return markup if self.random.random() < probability else ""

    def box(self, tag: str, names: str, inner: str, always_named: bool = False) -> str:
        tag = tag if self.random.random() < self.proper else "div"
        is_descriptive = always_named or self.random.random() < self.telling
        attribute = self.random.choice(["class", "class", "id"])
        return f'<{tag} {attribute}="{self.random.choice(names.split()) if is_descriptive else "x"}">{inner}</{tag}>'

    def anchor(self, probability: float) -> str:
        """With the given probability, generate an article section id that happens to contain a boilerplate keyword."""
        slug = self.random.choice(
            ["rail-travel", "sharing", "how-to-reply", "menu-of-1900"]
        )
        return self.maybe(probability, f' id="{slug}"')

    def intrusion(self) -> str:
        """Generate an inline ad or hidden element that is not part of the surrounding text."""
        attribute = self.random.choice(
            ['class="ad"', 'class="sponsored"', "hidden", 'style="display: none"']
        )
        tag, href = self.random.choice([("span", ""), ("span", ""), ("a", ' href="/"')])
        return f"<{tag}{href} {attribute}>{self.words(1, 30)}</{tag}>"

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.words(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 7))
        ]
        prefix, suffix = self.random.choice(
            [("<li>", "</li>"), ("<li>", "</li>"), ("<p>", "</p>"), ("", " | ")]
        )
        items = "".join(f"{prefix}{link}{suffix}" for link in links)
        return f"<ul>{items}</ul>" if prefix == "<li>" else items

    def inset(self, always_named: bool = False) -> str:
        blurb = self.random.choice(["{}", "<p>{}</p>", '<a href="/">{}</a>']).format(
            self.words(3, 40)
        )
        heading = self.maybe(0.6, f"<h3>{self.words(1, 4)}</h3>")
        return self.random.choice(
            [
                self.box("aside", "ad advert promo sponsored", blurb, always_named),
                self.box(
                    "div",
                    "cookie-notice newsletter",
                    f"{blurb}<button>oo</button>",
                    always_named,
                ),
                self.box(
                    "aside", "related-posts share-links tags", heading + self.links(9)
                ),
                f"<form>{heading}<p>{self.words(2, 20)}</p><input><button>oo</button></form>",
                f"<div hidden>{blurb}</div>",
                f'<div id="vendor-ad-{self.random.randint(1, 9)}">{blurb}</div>',
                f"<p>{self.intrusion()}</p>",
                f'<div><span class="share">{self.words(1, 8)}</span></div>',
            ]
        )

    def comments(self, always_named: bool = False) -> str:
        author = self.random.choice(
            ['<div><a href="/">{}</a></div>', "<b>{}</b>", "<h4>{}</h4>", ""]
        )
        tag = self.random.choice(["article", "div"])
        reply_link = self.maybe(0.4, '<a href="/">ooooo</a>')
        posts = [
            self.box(
                tag,
                "comment reply",
                f"{author.format(self.words(1, 3))}<p>{self.words(3, 120)}</p>{reply_link}",
            )
            for _ in range(self.random.randint(1, 6))
        ]
        inner = self.maybe(0.6, f"<h3>{self.words(1, 3)}</h3>") + "".join(posts)
        return self.box("section", "comments discussion responses", inner, always_named)

    def passage(self) -> str:
        def words(min_words: int, max_words: int) -> str:
            return self.words(min_words, max_words, MAIN_LETTER)

        def items(tag: str, max_words: int, n_min: int = 2) -> str:
            return "".join(
                f"<{tag}>{words(1, max_words)}</{tag}>"
                for _ in range(self.random.randint(n_min, n_min + 2))
            )

        section_tag = self.random.choice(["section", "section", "div"])
        title = f"<h2>{words(1, 6)}</h2>"
        title = title if section_tag == "div" else self.maybe(0.8, title)
        css_class = self.random.choice(["comment", "legal", "popup", "related", "menu"])
        variant_weights = {
            f"<p>{words(15, 160)}</p>": 10,
            f"<p{self.anchor(0.1)}>{words(1, 15)}</p>": 2,
            f"<p>{words(1, 80)} {self.intrusion()} {self.maybe(0.7, words(1, 50))}</p>": 1.2,
            f'<p>{words(1, 50)} <i class="{css_class}">{words(1, 9)}</i> {self.maybe(0.7, words(1, 30))}</p>': 0.8,
            f'<p>{words(3, 50)} <a href="/">{words(1, 6)}</a> {words(2, 30)}</p>': 3,
            f"<h2{self.anchor(0.5)}>{words(1, 9)}</h2><p>{words(15, 120)}</p>": 2,
            f"<{section_tag}{self.anchor(0.7)}>{title}{items('p', 120, 1)}</{section_tag}>": 2,
            f"<ul{self.anchor(0.2)}>{items('li', 25)}</ul>": 1,
            f"<blockquote><p>{words(5, 60)}</p></blockquote>": 0.6,
            f"<table{self.anchor(0.2)}><tr>{items('th', 3)}</tr><tr>{items('td', 6)}</tr></table>": 0.5,
            f"<figure><img><figcaption>{words(3, 20)}</figcaption></figure>": 0.4,
            f"<pre>{words(4, 50)}</pre>": 0.4,
            self.inset(always_named=True): 1.5,
        }
        return self.random.choices(list(variant_weights), variant_weights.values())[0]

    def article(self) -> str:
        passages = [f"<p>{self.words(8, 160, MAIN_LETTER)}</p>"]
        passages += [
            self.passage() for _ in range(self.random.choice([0, 1, 2, 4, 6, 9, 14]))
        ]
        self.random.shuffle(passages)
        body = "".join(passages)
        if self.random.random() < 0.2:
            prefix, suffix = self.random.choice([("<div>", "</div>"), ("", "<br><br>")])
            body = body.replace("<p>", prefix).replace("</p>", suffix)
        elif self.random.random() < 0.2:
            body = "".join(
                f"<section>{''.join(passages[i : i + 3])}</section>"
                for i in range(0, len(passages), 3)
            )
        if self.random.random() < 0.4:
            body = self.box("div", "entry-content article-body text", body)
        level = self.random.choice("1111112")
        headline = self.maybe(
            0.9, f"<h{level}>{self.words(2, 14, MAIN_LETTER)}</h{level}>"
        )
        headline = (
            self.maybe(0.2, self.box("header", "entry-header", headline)) or headline
        )
        suffix = self.maybe(0.2, self.box("footer", "post-footer", self.links(2), True))
        return self.box(
            "article",
            "post story",
            headline + body + suffix + self.maybe(0.15, self.comments(True)),
        )

    def page(self, article: str) -> str:
        menu = self.box("nav", "menu navbar breadcrumbs", self.links(2))
        title = self.random.choice(
            ["<div>{}</div>", "<p>{}</p>", '<h1><a href="/">{}</a></h1>', "<h2>{}</h2>"]
        )
        header = self.random.choice(
            [
                "",
                menu,
                self.box("header", "header masthead", title.format("ooo oooo") + menu),
            ]
        )
        content = (
            self.maybe(0.3, self.inset()) + article + self.maybe(0.3, self.inset())
        )
        content += self.maybe(0.5, self.comments())
        about = self.maybe(
            0.5, f"<h3>{self.words(1, 3)}</h3><p>{self.words(5, 120)}</p>"
        )
        columns = [
            self.maybe(0.5, self.box("main", "main content", content)) or content,
            self.maybe(
                0.6, self.box("aside", "sidebar rail widget", about + self.links(8))
            ),
        ]
        self.random.shuffle(columns)
        layout = self.random.choices(
            [
                "{}{}",
                "<div>{}{}</div>",
                '<div class="has-sidebar">{}{}</div>',
                "<table><tr><td>{}<td>{}</table>",
            ],
            [4, 3, 1, 1],
        )[0]
        footer_text = self.random.choice(["{}", "<p>{}</p>"]).format(
            self.words(3, 40)
        ) + self.maybe(0.5, self.links(3))
        footer = self.maybe(
            0.85, self.box("footer", "footer copyright", footer_text)
        ) + self.maybe(0.2, self.inset())
        body = self.maybe(0.3, self.inset()) + header + layout.format(*columns) + footer
        return self.random.choices(
            [body, f"<div>{body}</div>", f"<form>{body}</form>"], [10, 6, 1]
        )[0]


def generate_synthetic_page(seed: int) -> str:
    """Generate a page from a seed. One in 12 is a bare main text fragment, and one is clearly marked boilerplate."""
    generator = _PageGenerator(seed)
    if seed % 12 == 1:
        generator.telling = 1
        return generator.page("")
    if seed % 12:
        return generator.page(generator.article())
    template = generator.random.choice(["{}<br>", "<p>{}</p>", "<div>{}</div>"])
    return "".join(
        template.format(generator.words(1, 80, MAIN_LETTER))
        for _ in range(generator.random.randint(1, 3))
    )
