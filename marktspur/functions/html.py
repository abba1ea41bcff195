"""Per-page HTML parsing, run inside Spark tasks by ``mapInArrow``.

Only the standard library's ``html.parser`` is used.  A page is parsed once into a
light element tree, and the raw texts the tracker needs are read from it with the
selector forms the result pages use: tag, class, class-substring and descendant.
Everything after that (trimming, ids, prices, counts) is done by Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"})
SKIPPED_TEXT = frozenset({"script", "style", "template"})

TITLE_SELECTORS = [(".aditem-main--title-line", "a"), ("h2", "a"), (".text-module-begin", "a")]
PRICE_CLASSES = ["aditem-main--middle--price-shipping--price", "aditem-main--middle--price",
                 "aditem-detail-price"]
LOCATION_CLASSES = ["aditem-main--bottom--left", "aditem-main--bottom", "aditem-details"]
BADGE_CLASS_PARTS = ["user-badge", "user-satisfaction", "user-rating"]
# Result-count headers, most specific first; the first three may be read digit by digit.
COUNT_SELECTORS = [("span", "breadcrumb-title-count", None), ("span", "ad-count", None),
                   ("h1", "breadcrumb-title-count", None), (None, "margin-bottom-five", "h1"),
                   (None, "margin-bottom-five", "span"), ("span", "counter-info", None),
                   ("h1", None, None)]
IMAGE_FRAME = ".aditem-image"
# What the descendant selectors above ask of an element's ancestors: a tag, or a class after a dot.
ANCESTORS = frozenset({IMAGE_FRAME, *(outer for outer, _ in TITLE_SELECTORS),
                       *("." + cls for _, cls, inner in COUNT_SELECTORS if inner is not None)})


class Element:
    """A node that knows which ``ANCESTORS`` it lies ``inside`` of, but not its parent: a tree
    without cycles is freed as soon as its page is done."""

    __slots__ = ("tag", "attrs", "classes", "children", "inside", "_below")

    def __init__(self, tag: str, attrs: dict, inside: frozenset[str]):
        self.tag = tag
        self.attrs = attrs
        self.classes = (attrs.get("class") or "").split()
        self.children: list = []
        self.inside = inside
        own = [name for name in (tag, *["." + c for c in self.classes]) if name in ANCESTORS]
        self._below = inside.union(own) if own else inside

    def add(self, tag: str, attrs: list) -> "Element":
        child = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self._below)
        self.children.append(child)
        return child

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag not in SKIPPED_TEXT:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, frozenset())
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = self.stack[-1].add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_tree(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


class Contents:
    """The elements inside ``scope`` in document order, and the first one of each class and tag."""

    def __init__(self, scope: Element):
        self.scope = scope
        self.elements = list(scope.descendants())
        self.of_class: dict[str, Element] = {}
        self.of_tag: dict[str, Element] = {}
        for el in self.elements:
            self.of_tag.setdefault(el.tag, el)
            for name in el.classes:
                self.of_class.setdefault(name, el)

    def first_inside(self, tag: str, outer: str) -> Element | None:
        """The first ``tag`` that lies in ``outer``, one of ``ANCESTORS``."""
        return next((el for el in self.elements if el.tag == tag and outer in el.inside), None)

    def first_of_classes(self, classes: list[str]) -> Element | None:
        """The first element of the first class that has any."""
        return next((self.of_class[cls] for cls in classes if cls in self.of_class), None)


def containers(page: Contents) -> list[Contents]:
    """``article.aditem`` elements, or if there are none ``li.aditem`` ones."""
    items = [el for el in page.elements if "aditem" in el.classes]
    found = [el for el in items if el.tag == "article"] or [el for el in items if el.tag == "li"]
    return [Contents(el) for el in found]


def title_link(item: Contents) -> Element | None:
    for outer, tag in TITLE_SELECTORS:
        found = item.first_inside(tag, outer)
        if found is not None:
            return found
    return None


def page_yield(html: str, with_counts: bool) -> dict:
    """How many containers of a page still hold each field, without the fields' texts."""
    page = Contents(parse_tree(html))
    items = containers(page)
    return {
        "containers": len(items),
        "with_adid": sum(bool(item.scope.attrs.get("data-adid")) for item in items),
        "with_title": sum(title_link(item) is not None for item in items),
        "with_price": sum(item.first_of_classes(PRICE_CLASSES) is not None for item in items),
        "with_location": sum(item.first_of_classes(LOCATION_CLASSES) is not None for item in items),
        "with_image": sum("img" in item.of_tag for item in items),
        "count_texts": count_texts(page) if with_counts else None,
        "page_text": page.scope.text() if with_counts else None,
    }


def container_fields(item: Contents) -> dict:
    """Raw field texts of one listing container."""
    title_el = title_link(item)
    price_el = item.first_of_classes(PRICE_CLASSES)
    loc_el = item.first_of_classes(LOCATION_CLASSES)
    img = item.first_inside("img", IMAGE_FRAME)
    if img is None:
        img = item.of_tag.get("img")
    top = item.of_class.get("aditem-main--top")
    top_texts = [] if top is None else [e.text() for e in top.descendants() if e.tag in ("span", "div")]
    badge_text = None
    for el in item.elements:
        raw_class = el.attrs.get("class") or ""
        if any(part in raw_class for part in BADGE_CLASS_PARTS):
            clean = " ".join(el.text().split())
            if clean and len(clean) < 50:
                badge_text = el.text()
                break
    return {
        "ad_id": item.scope.attrs.get("data-adid"),
        "title": None if title_el is None else title_el.text(),
        "link": None if title_el is None else title_el.attrs.get("href", ""),
        "price_text": None if price_el is None else price_el.text().strip(),
        "location_text": None if loc_el is None else loc_el.text(),
        "css_class": item.scope.attrs.get("class", ""),
        "topad_badge": "badge-topad" in item.of_class,
        "img_src": None if img is None else img.attrs.get("src"),
        "img_data_src": None if img is None else img.attrs.get("data-src"),
        "top_texts": top_texts,
        "badge_text": badge_text,
    }


def count_texts(page: Contents) -> list[dict]:
    """Stripped texts of the result-count headers, by selector then document order."""
    out = []
    for index, (tag, cls, inner) in enumerate(COUNT_SELECTORS):
        if inner is None:
            hits = [el for el in page.elements if el.tag == tag and (cls is None or cls in el.classes)]
        else:
            hits = [el for el in page.elements if el.tag == inner and "." + cls in el.inside]
        out += [{"selector": index, "text": el.text().strip()} for el in hits]
    return out


def parse_page(html: str, with_counts: bool) -> dict:
    """Containers (in document order) and, for a first page, the count candidates."""
    page = Contents(parse_tree(html))
    items = [container_fields(item) for item in containers(page)]
    return {"items": items, "n_containers": len(items), "count_texts": count_texts(page) if with_counts else None,
            "page_text": page.scope.text() if with_counts else None}
