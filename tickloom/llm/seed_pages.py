"""Synthetic training pages for the extractor, built from hand-labelled fragments in common layouts.

All text is fictional. A corpus provides training examples only for the layouts it happens to
contain whose markup identifies the article. Seed pages cover the other layouts, including pages
with no semantic markup at all.
"""

import random

_TITLES = [
    "Harbour bridge reopens after two years",
    "Why bread rises",
    "Field notes, part 3",
]
_SENTENCES = [
    "The work took longer than anyone had planned, mostly because of the weather.",
    "Nobody on the committee had seen the old drawings before last spring.",
    "It did not last.",
    "According to the <a href='/report'>annual report</a>, about a third of the trees are new.",
    "What would it take to do the same thing again on a much larger scale?",
    "Residents were <em>not</em> asked, and several of them have since moved away.",
]
_ARTICLE_PARTS = [
    *["<p>{text}</p>"] * 6,
    "<p>{sentence}</p>",
    "<p>Yes.</p>",
    "<div>{text}</div>",
    "<h2>{title}</h2><p>{text}</p>",
    "<section><h3>{title}</h3><p>{text}</p></section>",
    "<blockquote>{sentence}</blockquote>",
    "<ul><li>{sentence}<li>Two cups of flour</ul>",
    "<ol><li>{sentence}<li>{sentence}</ol>",
    "<dl><dt>Yeast<dd>{sentence}</dl>",
    "<pre>total = price * count</pre>",
    "<figure><img src='a.png'><figcaption>{title}</figcaption></figure>",
    "<table><tr><th>Year<th>Visitors<tr><td>2021<td>4,310</table>",
]
_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"
_TEASERS = (
    "<h3>Most read</h3><p><a href='/1'>{title}</a></p><p><a href='/2'>{title}</a></p>"
)

# Boilerplate templates as (tag, class name for div-based layouts, inner HTML).
_HEADER_BOILERPLATE = [
    (
        "header",
        "site-header",
        "<h1><a href='/'>The Example Post</a></h1><p>Since 1921</p>",
    ),
    ("nav", "menu", _LINKS),
    (
        "nav",
        "breadcrumbs",
        "<a href='/'>Home</a> &gt; <a href='/n'>News</a> &gt; Local",
    ),
    (
        "dialog",
        "cookie-notice",
        "<p>We use <a href='/c'>cookies</a>.</p><button>Accept</button>",
    ),
]
_INLINE_BOILERPLATE = [
    ("div class='ad'", "advert", "<a href='/buy'>Half price on all garden tools!</a>"),
    ("aside", "sidebar", _TEASERS),
    ("div class='share'", "related", _TEASERS),
    (
        "form",
        "newsletter",
        "<label>Your address</label><input><button>Sign up</button>",
    ),
    ("nav", "pagination", "<a href='/1'>Previous</a> <a href='/3'>Next</a>"),
]
_FOOTER_BOILERPLATE = [
    (
        "footer",
        "footer",
        f"{_LINKS}<p>&copy; The Example Post. All rights reserved.</p>",
    )
]
_COMMENT = "<h4>A reader</h4><p>{text}</p>"
_TEXT_HEAVY_BOILERPLATE = [
    (
        "section id='comments'",
        "comments",
        f"<h2>2 comments</h2><article>{_COMMENT}</article>",
    ),
    ("ol class='replies'", "comment", f"<li>{_COMMENT}<li>{_COMMENT}"),
    ("div hidden", "hidden", "<p>{text}</p>"),
    *(
        (tag, name, "<p>{text}</p><p>{text}</p>")
        for tag, name, _ in _HEADER_BOILERPLATE
        + _INLINE_BOILERPLATE
        + _FOOTER_BOILERPLATE
    ),
    *(
        (tag, name, "{sentence}")
        for tag, name, _ in _HEADER_BOILERPLATE
        + _INLINE_BOILERPLATE
        + _FOOTER_BOILERPLATE
    ),
]
_CONTAINERS = {
    "tags": [
        "<article>{}</article>",
        "<main>{}</main>",
        "<main><article>{}</article></main>",
    ],
    "classes": [
        "<div class='post'>{}</div>",
        "<div id='content'>{}</div>",
        "<div>{}</div>",
        "{}",
    ],
    "nothing": ["<div>{}</div>", "<table><tr><td>{}</td></tr></table>", "{}"],
}


def generate_seed_pages(count: int = 240) -> list[tuple[str, str]]:
    """Generate a deterministic list of (page HTML, article HTML) pairs."""
    rng, styles = random.Random(0), list(_CONTAINERS)
    templates = [
        "{text}",
        "{title}",
        "<p>{sentence}</p>",
        "<p>{title}</p>",
        "<div>Yes</div>",
        "Yes",
    ]
    fragments = [_fill_template(rng, template) for template in templates * 2]
    pages = [_generate_page(rng, styles[i % len(styles)]) for i in range(count)]
    return [*pages, *zip(fragments, fragments)]


def _fill_template(rng: random.Random, template: str) -> str:
    """Fill placeholders with sample text, prefixed with a random number to keep blocks distinct."""
    text = " ".join(rng.sample(_SENTENCES, rng.randint(1, 5)))
    texts = {
        "text": text,
        "sentence": rng.choice(_SENTENCES),
        "title": rng.choice(_TITLES),
    }
    return template.format(
        **{key: f"{rng.randrange(10**6)} {value}" for key, value in texts.items()}
    )


def _generate_page(rng: random.Random, markup_style: str) -> tuple[str, str]:
    def generate_boilerplate(
        templates: list[tuple[str, str, str]], max_elements: int
    ) -> str:
        text_heavy = (
            []
            if markup_style == "nothing"
            else rng.sample(_TEXT_HEAVY_BOILERPLATE, len(templates) + 1)
        )
        elements = []
        for tag, name, content in rng.choices(
            templates + text_heavy, k=rng.randint(0, max_elements)
        ):
            start_tag = {
                "tags": tag,
                "classes": f"div class='{name}'",
                "nothing": "div",
            }[markup_style]
            elements.append(
                f"<{start_tag}>{_fill_template(rng, content)}</{start_tag.split()[0]}>"
            )
        return "".join(elements)

    container = rng.choice(_CONTAINERS[markup_style])
    is_semantic = container not in _CONTAINERS["nothing"]
    ambiguous_parts = (
        ["<p><a href='/source'>{title}</a></p>", "<p>Copyright {title}</p>"]
        if is_semantic
        else []
    )
    body_parts = rng.choices(_ARTICLE_PARTS + ambiguous_parts, k=rng.randint(0, 8))
    article = [
        _fill_template(rng, part)
        for part in ["<h1>{title}</h1>", "<p>{text}</p>", *body_parts]
    ]
    body = "".join(
        part + generate_boilerplate(_INLINE_BOILERPLATE, rng.randint(0, 1))
        for part in article
    )
    noise = (
        _fill_template(rng, rng.choice(["", "<p>{text}</p>", "<div>{title}</div>"]))
        if is_semantic
        else ""
    )
    header_footer = generate_boilerplate(_HEADER_BOILERPLATE, 4), generate_boilerplate(
        _INLINE_BOILERPLATE, 2
    ) + noise + generate_boilerplate(_FOOTER_BOILERPLATE, 2)
    return (
        f"<html><body>{container.format(body).join(header_footer)}</body></html>",
        "".join(article),
    )
