"""Extract visible text, title, links and meta tags from HTML. Malformed markup parses in linear time without errors."""

import re
from html import unescape

# Elements whose content is not shown as text, and elements that begin a new line.
_HIDDEN_TAG_NAMES = "noscript|script|style|template"
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head|header|hr|li|"
    "main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG_END = rf"{_ATTRIBUTES}(?:>|\Z)"
_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAG_NAMES})(?![\w-]).*?(?:</\1\s*+>|\Z))",
    re.I | re.S,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})(?![\w-]){_TAG_END}", re.I)
_ANY_TAG = re.compile(rf"<[a-zA-Z/!?]{_TAG_END}")
_METADATA_TAG = re.compile(
    rf"<(a|html|img|link|meta|title)(?![\w-])({_ATTRIBUTES})(?:>([^<]*+)|\Z)", re.I
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w:-])([\w:-]++)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))"""
)


def parse_page(markup: str) -> tuple[str, dict]:
    """Return the page's text, one line per block element, and its ``title``, ``lang``, ``links`` and ``metas``."""
    markup = _HIDDEN_CONTENT.sub("", markup.replace("\0", ""))
    blocks = _ANY_TAG.sub("", _BLOCK_TAG.sub("\0", markup))
    lines = (" ".join(block.split()) for block in unescape(blocks).split("\0") if block)
    return "\n".join(filter(None, lines)), _extract_metadata(markup)


def _extract_metadata(markup: str) -> dict:
    metadata = {"title": None, "lang": None, "links": [], "metas": []}
    for tag, raw_attributes, following_text in _METADATA_TAG.findall(markup):
        attributes = {
            name.lower(): unescape("".join(value))
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        tag = tag.lower()
        text = " ".join(unescape(following_text).split())
        if tag == "title":
            metadata["title"] = metadata["title"] or text
        elif tag == "html":
            metadata["lang"] = attributes.get("lang")
        elif tag == "meta":
            metadata["metas"].append(attributes)
        elif url := attributes.get("href") or attributes.get("src"):
            metadata["links"].append(
                {"tag": tag, "url": url, "text": text if tag == "a" else ""}
            )
    return metadata
