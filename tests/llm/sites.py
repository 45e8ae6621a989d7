"""Synthetic websites with randomized layouts and typical boilerplate."""

import random

from tests.llm.corpora import generate_words

# Maps each page section's typical CSS class to its semantic HTML tag.
BOILERPLATE_TAGS = {
    "site-header": "header",
    "menu": "nav",
    "cookie-notice": "div",
    "sidebar": "aside",
    "advert": "div",
    "footer": "footer",
    "comments": "section",
    "comment": "div",
    "post": "article",
    "entry-content": "div",
    "content": "main",
    "wrapper": "div",
}


class SyntheticSite:
    """A generated site. `marks` sets what identifies its sections: 'tags', 'classes' or 'nothing'."""

    def __init__(self, seed: int, marks: str) -> None:
        self._rng = random.Random(seed)
        self._marks = marks
        self._name, self._menu = self._words(1, 1), self._links()
        self._notices = [f"<p>{self._words(8, 40)}</p>" for _ in range(4)]
        optional_features = (
            "entry-content content wrapper site_h1 titled left_sidebar".split()
        )
        self._lacks = {
            feature for feature in optional_features if self._rng.random() < 0.5
        }

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and article text."""
        wrap, (tagline, notice, about, footer) = self._box, self._notices
        lines, body = self._article()
        comments = "".join(
            wrap("comment", f"<b>{self._words(1, 2)}</b><p>{self._words(3, 90)}</p>")
            for _ in range(self._rng.choice([0, 1, 2, 3, 6]))
        )
        post = wrap("post", f"<h1>{lines[0]}</h1>{wrap('entry-content', body)}")
        columns = [
            wrap("sidebar", f"<h3>About</h3>{about}{self._links()}"),
            wrap("content", post + wrap("comments", f"<h3>Comments</h3>{comments}")),
        ]
        logo_template = (
            "<a href=/>{}</a>" if "site_h1" in self._lacks else "<h1>{}</h1>"
        )
        sections = [
            wrap("site-header", logo_template.format(self._name) + tagline),
            wrap("menu", self._menu),
            wrap("cookie-notice", notice) * self._rng.randrange(2),
            wrap("advert", self._words(5, 25)),
            *(reversed(columns) if "left_sidebar" in self._lacks else columns),
            wrap("footer", footer),
        ]
        title = self._name if "titled" in self._lacks else f"{lines[0]} | {self._name}"
        return f"<title>{title}</title>{wrap('wrapper', ''.join(sections))}", "\n".join(
            lines
        )

    def _article(self) -> tuple[list[str], str]:
        templates = ["<p>{}</p>"] * 5 + [
            "<h3>{}</h3><p>{}</p>",
            "<blockquote><p>{}</p></blockquote>",
        ]
        templates += ["<ul><li>{}<li>{}</ul>", "<table><tr><td>{}<td>{}</table>"]
        body = templates[0] + "".join(
            self._rng.choices(templates, k=self._rng.choice([0, 1, 3, 7]))
        )
        lines = [self._words(8, 60) for _ in range(body.count("{}"))]
        return [self._words(4, 9), *lines], body.format(*lines)

    def _box(self, name: str, content: str) -> str:
        if name in self._lacks:
            return content
        tag = BOILERPLATE_TAGS[name] if self._marks == "tags" else "div"
        return f"<{tag}{'' if self._marks == 'nothing' else f' class={name}'}>{content}</{tag}>"

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li><a href=/>{self._words(1, 5)}</a>' for _ in range(4))}</ul>"

    def _words(self, least: int, most: int) -> str:
        return " ".join(generate_words(self._rng, self._rng.randint(least, most)))
