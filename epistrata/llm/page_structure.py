"""The structure of web pages: reading a page into text slots, and wrappers that fit all pages of a host.

A wrapper is a union-free regular expression over the tags of a page: elements in order, each with
an expression for its inside, some of them optional or repeated, with text slots between. It is
inferred from the pages themselves. Two token streams are aligned; where they differ, what one of
them lacks becomes optional, what follows itself becomes a repeated group, and differing texts
share a slot.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator, Sequence

# A comment, an element whose inside is no text of the page, a tag, or a declaration.
TOKENS = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|title|template|noscript|iframe|object|svg|canvas|audio|video|select|button|textarea)(?=[\s/>])[^>]*+"
    r"(?:>.*?</\1\s*+>|.*)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that end a line of text; all others run on within it.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p
pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that give a page its structure, and those that do so only outside its text.
CONTAINERS = frozenset("article aside details dialog div fieldset footer form header main menu nav search section".split())
LISTS = frozenset("dl ol table ul".split())
# Elements that the next one of their kind ends.
ENDED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
# Elements and names of elements that hold no main text.
ASIDE_TAGS = frozenset("aside dialog fieldset footer form header menu nav search".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertisements advertising alert alerts banner banners
breadcrumb breadcrumbs captcha comment comments complementary contentinfo consent cookie cookies copyright dialog disqus
footer gdpr header login masthead menu menus modal nav navbar navigation newsletter notice notices notification overlay
pager pagination paywall popup promo promotion recommended related replies reply respond search share sharing sidebar
signin signup social sponsor sponsored subscribe subscription toolbar topbar trending widget widgets""".split())
# Names of the part of a page that holds its text, without hyphens and underscores.
TEXT_NAMES = frozenset("""article articlebody articlecontent articletext content contentbody entry entrycontent maincontent
pagecontent post postbody postcontent posttext story storybody storycontent""".split())
TEXT_WORDS = frozenset("article entry post story".split())

# How surely the inside of an element is main text.
NEVER, ANYWHERE, NAMED, MAIN, ARTICLE = range(5)
LONGEST_PERIOD = 8              # elements in one turn of a repeated group
DEEPEST = 100                   # levels of structure; elements further in are put beside each other
SLOT = "#"


class Node:
    """An element, a repeated group of elements, or a text slot; ``slots`` are places in a page's texts."""

    __slots__ = ("label", "optional", "repeated", "inside", "slots")

    def __init__(self, label: str, inside: list[Node] = (), slots: Sequence[int] = (), optional=False, repeated=False):
        self.label, self.inside, self.slots = label, list(inside), list(slots)
        self.optional, self.repeated = optional, repeated

    def to_list(self) -> list:
        return [self.label, int(self.optional) + 2 * int(self.repeated), [n.to_list() for n in self.inside]]

    @classmethod
    def from_list(cls, found: list) -> Node:
        label, flags, inside = found
        return cls(label, [cls.from_list(n) for n in inside], (), bool(flags & 1), bool(flags & 2))


def _group(nodes: list[Node]) -> Node:
    return nodes[0] if len(nodes) == 1 else Node(_turn(nodes), nodes)


def _turn(nodes: Sequence[Node]) -> str:
    return "(" + " ".join(n.label for n in nodes) + ")"


def merged(a: Node, b: Node) -> Node:
    """The expression for what ``a`` or ``b`` fits; both have one label. ``a`` becomes it."""
    if a.inside or b.inside:
        a.inside = aligned(a.inside, b.inside)
    a.slots += b.slots
    a.optional, a.repeated = a.optional or b.optional, a.repeated or b.repeated
    return a


def folded(nodes: Sequence[Node]) -> list[Node]:
    """``nodes`` with each element or group that follows itself made a repeated one."""
    out: list[Node] = []
    for node in nodes:
        out.append(node)
        found = True
        while found:
            found = False
            for k in range(1, min(LONGEST_PERIOD, len(out) - 1) + 1):
                last = out[-k:]
                if out[-k - 1].label == (last[0].label if k == 1 else _turn(last)):        # one more turn of a group
                    before, start = [out[-k - 1]], len(out) - k - 1
                    last = [_group(last)]
                elif k > 1 and 2 * k <= len(out) and all(a.label == b.label for a, b in zip(out[-2 * k:-k], last)):
                    before, start = [_group(out[-2 * k:-k])], len(out) - 2 * k
                    last = [_group(last)]
                else:
                    continue
                optional = before[0].optional and last[0].optional
                both = merged(before[0], last[0])
                both.optional, both.repeated = optional, both.label != SLOT
                out[start:] = [both]
                found = True
                break
    return out


def pairs(xs: Sequence[Node], ys: Sequence[Node]) -> Iterator[tuple[Node | None, Node | None]]:
    """Both streams in step; at a mismatch, the stream in which the other's element comes up sooner skips to it."""
    i = j = 0
    while i < len(xs) and j < len(ys):
        x, y = xs[i], ys[j]
        if x.label == y.label:
            yield x, y
            i, j = i + 1, j + 1
        elif x.label[0] == "(" and _turn(ys[j:j + len(x.inside)]) == x.label:              # a single turn of a group
            yield x, _group(list(ys[j:j + len(x.inside)]))
            i, j = i + 1, j + len(x.inside)
        elif y.label[0] == "(" and _turn(xs[i:i + len(y.inside)]) == y.label:
            yield _group(list(xs[i:i + len(y.inside)])), y
            i, j = i + len(y.inside), j + 1
        else:
            later_x = next((k for k in range(i + 1, len(xs)) if xs[k].label == y.label), None)
            later_y = next((k for k in range(j + 1, len(ys)) if ys[k].label == x.label), None)
            if later_y is not None and (later_x is None or later_y - j <= later_x - i):
                yield None, y
                j += 1
            else:
                yield x, None
                i += 1
    for x in xs[i:]:
        yield x, None
    for y in ys[j:]:
        yield None, y


def aligned(xs: Sequence[Node], ys: Sequence[Node]) -> list[Node]:
    """The expression that fits both streams."""
    out = []
    for x, y in pairs(xs, ys):
        if x and y:
            out.append(merged(x, y))
        else:
            only = x or y
            out.append(Node(only.label, only.inside, only.slots, True, only.repeated))
    return folded(out)


def texts_with_paths(nodes: Sequence[Node], path: str = "") -> Iterator[tuple[str, Node]]:
    """Each text slot with the labels of the elements around it; groups add none."""
    for node in nodes:
        if node.label == SLOT:
            yield path, node
        else:
            yield from texts_with_paths(node.inside, path if node.label[0] == "(" else f"{path}/{node.label}")


class Wrapper:
    """The expression for all pages of a host, with numbered text slots."""

    def __init__(self, text: str):
        self.root = [Node.from_list(n) for n in json.loads(text)]
        self.first: dict[str, int] = {}                         # the first slot with a path
        for number, (path, node) in enumerate(texts_with_paths(self.root)):
            node.slots = [number]
            self.first.setdefault(path, number)

    def slots_of(self, page: Sequence[Node]) -> dict[int, int]:
        """The wrapper's slot for each text of a page.

        The turns of groups can be cut in several ways; a text that so has no place in the order of
        the expression takes the first slot inside the same elements.
        """
        found: dict[int, int] = {}
        left = [(self.root, page)]
        while left:
            for own, other in pairs(*left.pop()):
                if own and other:
                    found.update(dict.fromkeys(other.slots, own.slots[0] if own.slots else -1))
                    left.append((own.inside, other.inside))
        for path, node in texts_with_paths(page):
            for place in node.slots:
                found.setdefault(place, self.first.get(path, -1))
        return found


def infer_wrapper(structures: Iterator[str]) -> str:
    """Align the structures of pages, or wrappers of some of them, one after the other."""
    wrapper: list[Node] = []
    for n, text in enumerate(structures):
        nodes = [Node.from_list(node) for node in json.loads(text)]
        wrapper = aligned(wrapper, nodes) if n else nodes
    return to_text(wrapper)


def to_text(nodes: Sequence[Node]) -> str:
    return json.dumps([n.to_list() for n in nodes], separators=(",", ":"))


class Page:
    """The texts of a page outside what is never main text, and the structure that they lie in.

    ``texts`` holds how surely each is main text, the text itself, and how much of it is in links.
    Elements without text are left out of the structure.
    """

    def __init__(self, source: str | None):
        self.texts: list[tuple[int, str, int]] = []
        self.best = ANYWHERE                                    # the surest kind of element that the page has
        self.nodes = folded(self._read(source or ""))

    def _read(self, source: str) -> list[Node]:
        open_tags: list[str] = [""]                             # structural elements: tag, label, kind and inside
        labels, kinds, insides = [""], [ANYWHERE], [[]]
        pieces: list[str] = []
        linked = in_link = at = 0

        def end_text() -> None:
            nonlocal linked
            text = " ".join("".join(pieces).split()) if pieces else ""
            if text:
                insides[-1].append(Node(SLOT, slots=[len(self.texts)]))
                self.texts.append((kinds[-1], text, linked))
            pieces.clear()
            linked = 0

        def end_element() -> None:
            end_text()
            open_tags.pop(), kinds.pop()
            label, inside = labels.pop(), insides.pop()
            if len(insides) > DEEPEST:
                insides[-1] += inside
            elif inside:
                insides[-1].append(Node(label, folded(inside)))

        for token in TOKENS.finditer(source):
            if kinds[-1] != NEVER and token.start() > at:
                text = source[at:token.start()]
                text = html.unescape(text) if "&" in text else text
                pieces.append(text)
                linked += len(text) if in_link else 0
            at = token.end()
            tag = token[3]
            if not tag:
                continue
            tag = tag.lower()
            if tag in BLOCKS:
                pieces.append(" ")
            if token[2]:
                if tag == "a":
                    in_link = 0
                if tag in open_tags:
                    while open_tags[-1] != tag:
                        end_element()
                    end_element()
                continue
            if tag == "a":
                in_link = 1
            if open_tags[-1] in ENDED_BY_NEXT and (tag == open_tags[-1] or open_tags[-1] == "p" and tag in BLOCKS - VOID):
                end_element()
            if tag in VOID:
                continue
            if tag in ("article", "main"):                      # these don't lie in a menu or header that was left open
                while open_tags[-1] in ("nav", "header", "menu"):
                    end_element()
            kind, name = element_kind(tag, token[4], kinds[-1])
            structural = tag in CONTAINERS or kind == NEVER != kinds[-1] or tag in LISTS and kind == ANYWHERE
            if structural:
                end_text()
                open_tags.append(tag), labels.append(f"{tag}.{name}" if name else tag), kinds.append(kind), insides.append([])
                self.best = max(self.best, kind)
        if kinds[-1] != NEVER and at < len(source):
            pieces.append(html.unescape(source[at:]))
        while len(open_tags) > 1:
            end_element()
        end_text()
        return insides[0]


def element_kind(tag: str, attributes: str, around: int) -> tuple[int, str]:
    """How surely an element's inside is main text, and the first of its names without digits."""
    name, aside, text = "", tag in ASIDE_TAGS, False
    if len(attributes) > 4:
        for attribute, *values in NAMES.findall(attributes):
            if tag in ("article", "main") and attribute.lower() == "id":                    # often the page's title
                continue
            for value in "".join(values).split():
                words = [w.lower() for w in WORDS.findall(value)]
                if value.lower().replace("-", "").replace("_", "") in TEXT_NAMES:
                    text = True
                elif len(words) <= 3 and not ASIDE_WORDS.isdisjoint(words):
                    own_header = "header" in words and (around == ARTICLE or not TEXT_WORDS.isdisjoint(words))
                    aside = aside or not own_header
                    if own_header and tag == "header":
                        aside = False
                elif words == ["main"]:
                    text = True
                if not name and value.isascii() and not any(c.isdigit() for c in value):
                    name = value
    if tag == "header" and around == ARTICLE:
        aside = False
    if tag == "form" and not name:                              # some sites put whole pages into one form
        aside = around != ANYWHERE
    if around == NEVER or aside:
        return NEVER, name
    return max(around, ARTICLE if tag == "article" else MAIN if tag == "main" else NAMED if text else ANYWHERE), name
