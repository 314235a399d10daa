"""Synthetic web pages, randomly assembled from an article and surrounding boilerplate."""

import random

from tests.llm.corpus import sentences

# HTML5 tag and conventional CSS class for each page section.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad-slot"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
}
MARKUP_STYLES = ("tags", "names", "opaque", "bare")


def generate_random_page(seed: int, style: str) -> tuple[str, str]:
    """Return a random page's HTML and its article text.

    `style` sets how sections are marked up: semantic tags (`tags`), descriptive class names (`names`),
    random class names (`opaque`) or no hints (`bare`).
    """
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return sentences(rng.getrandbits(32), rng.randint(min_words, max_words))

    def render_section(section: str, inner_html: str) -> str:
        tag, class_name = _SECTION_MARKUP[section]
        if style == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        classes = {
            "names": class_name,
            "opaque": f"c{rng.randrange(10**6)}",
            "bare": "",
        }[style]
        return f"<div class='{classes}'>{inner_html}</div>"

    def render_optional(section: str, inner_html: str) -> str:
        return render_section(section, inner_html) if rng.random() < 0.7 else ""

    def render_links() -> str:
        return (
            "<ul>"
            + "".join(
                f"<li><a href=/x>{random_text(1, 4)}</a>"
                for _ in range(rng.randint(3, 9))
            )
            + "</ul>"
        )

    def render_comments() -> str:
        byline = rng.choice(
            ["<b>{}</b>", "<div><a href=/u>{}</a> wrote</div>", "<h4>{}</h4>"]
        )
        entries = (
            f"<div>{byline.format(random_text(1, 2))}<p>{random_text(5, 90)}</p></div>"
            for _ in range(rng.randint(2, 9))
        )
        return rng.choice(
            ["", "<h3>Comments</h3>", f"<h3>{random_text(1, 3)}</h3>"]
        ) + "".join(entries)

    title = random_text(2, 9)
    paragraphs = [
        random_text(25, 90),
        *(random_text(1, 90) for _ in range(rng.randint(1, 12))),
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    main_sections = [
        render_section(
            "article", f"<h1>{title}</h1>" + rng.choice([body, f"<div>{body}</div>"])
        )
        + render_optional("comments", render_comments()),
        render_optional(
            "sidebar",
            f"<h3>{random_text(1, 3)}</h3><p>{random_text(5, 40)}</p>"
            + rng.choice(["", render_links()]),
        ),
        render_optional(
            "advert",
            rng.choice(["{}", "<p>{}</p>", "<a href=/buy>{}</a>"]).format(
                random_text(3, 15)
            ),
        ),
    ]
    rng.shuffle(main_sections)
    page = (
        render_optional("notice", f"<p>{random_text(8, 25)}</p><button>OK</button>")
        + render_optional(
            "header", f"<a href=/>{random_text(1, 2)}</a><p>{random_text(3, 8)}</p>"
        )
        + render_optional("menu", render_links())
        + rng.choice(["{}", "<div>{}</div>", "<div><div>{}</div></div>"]).format(
            "".join(main_sections)
        )
        + render_optional(
            "footer", f"<p>{random_text(5, 20)}</p>" + rng.choice(["", render_links()])
        )
    )
    return (
        f"<html><head><title>{title}</title></head><body>{page}</body></html>",
        " ".join([title, *paragraphs]),
    )
