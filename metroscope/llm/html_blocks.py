"""Text blocks of an HTML page, each with the containers that it stands in."""

from __future__ import annotations

import html
import re

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements whose content is not text to read; it ends at their closing tag only.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "object"}
# Elements that hold other blocks.  All of these and the ones below begin a new block of text.
CONTAINERS = {"html", "head", "body", "div", "nav", "article", "section", "main", "aside", "header", "footer", "form",
              "dialog", "menu", "figure", "details", "fieldset", "center", "table", "button"}
BREAKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "br", "hr",
          "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "figcaption", "summary", "legend", "address"}

# Containers around the article: by element, and perhaps by a word of their class, id or role.
# Such a word is a hint only; so is a form, which may hold the whole page.
FURNITURE = {"head", "nav", "footer", "aside", "dialog", "menu", "button"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "cookie", "cookies", "consent", "gdpr", "notice", "alert", "newsletter", "subscribe", "popup", "modal", "overlay",
    "sidebar", "complementary", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toolbar", "pagination",
    "header", "masthead", "footer", "contentinfo", "comment", "comments", "disqus", "replies", "related", "recommended",
    "share", "sharing", "social", "widget", "search", "login", "signup",
}
# What readers wrote is never the article, however much of it there is.
READERS_WORDS = {"comment", "comments", "disqus", "replies"}
ARTICLE = {"article", "main"}
# These hold the whole page or article, so their classes say nothing about one part of it, and often differ by page.
WHOLE = {"html", "body"} | ARTICLE
# Classes such as "has-sidebar" describe what stands beside or inside a container.
BESIDE = re.compile(r"\b(?:has|with|without|no)-[a-z-]+|\bcomments?-(?:open|closed)\b")
# The header of an article, not of the page.
OWN_HEADER = re.compile(r"\b(?:article|content|entry|post|story)-header\b")


def _name(tag: str, attributes: str, in_article: bool) -> tuple[str, bool, set[str]]:
    """A container's name with its class, id and role, whether it is page furniture, and words that hint at it.

    A header is furniture of the page, but part of the article when it stands in one.
    """
    if tag in WHOLE:
        return tag, False, set()
    found = " ".join("".join(m[1:]).lower() for m in ATTRIBUTE.findall(attributes)) if attributes else ""
    own_header = in_article or OWN_HEADER.search(found) is not None
    hints = FURNITURE_WORDS.intersection(re.split(r"[^a-z]+", BESIDE.sub("", found)))
    if own_header:
        hints.discard("header")
    if tag == "form":
        hints.add(tag)
    name = f"{tag}.{'.'.join(found.replace('/', '|').split())}" if found else tag
    return name, tag in FURNITURE or tag == "header" and not own_header, hints


def blocks(page: str) -> list[tuple[str, str, list[str]]]:
    """(containers, text, hints) of every block outside furniture elements, in page order.

    The hints are words of the containers' classes, ids and roles that are common for page furniture.

    Character references are decoded and runs of white space are one space.  Tags
    that are never closed end with the container around them.
    """
    out: list[tuple[str, str, list[str]]] = []
    stack: list[tuple[str, str, bool, set[str]]] = []  # element, path, whether in furniture, hints
    text: list[str] = []

    def flush() -> None:
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined and not (stack and stack[-1][2]):
                out.append((stack[-1][1], joined, sorted(stack[-1][3])) if stack else ("", joined, []))
            text.clear()

    at = 0
    while (m := TAG.search(page, at)) is not None:
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        closing, tag = m[1] == "/", m[2].lower()
        if tag == "svg" and m[3].rstrip().endswith("/"):  # empty, unlike HTML's own elements with such a slash
            continue
        if tag in RAW and not closing:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in BREAKS:
            flush()
        elif tag in CONTAINERS:
            flush()
            if closing:
                level = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
                if level is not None:
                    del stack[level:]
            else:
                name, furniture, hints = _name(tag, m[3], any(above[0] in ARTICLE for above in stack))
                path, out_of_article, above = stack[-1][1:] if stack else ("", False, set())
                stack.append((tag, f"{path}/{name}", furniture or out_of_article, above | hints))
    if at < len(page):
        text.append(page[at:])
    flush()
    return out
