"""Per-document YAML reading, run inside Spark tasks.

Each file is read with libyaml, one item of its list at a time, so that memory
holds the nodes of a single item however long the list is. Types are not
resolved: every scalar is kept as its source text, so `no`, `12:30` and `010`
stay strings and only a plain `~`, `null` or empty value becomes NULL.
Repeated keys at any level make the document invalid. The version is handed
back as text; Spark types and checks it.
"""

from __future__ import annotations

import yaml

try:
    _Loader = yaml.CSafeLoader
except AttributeError:
    _Loader = yaml.SafeLoader

# Plain scalars that mean NULL in YAML's core schema.
NULL_WORDS = ("", "~", "null", "Null", "NULL")

ITEM_TEXT_FIELDS = ("slug", "name", "youtube_url", "description")
AUTHOR_FIELDS = ("name", "wikipedia_fr_url")


class DocumentError(ValueError):
    """A readable file whose shape does not fit a document."""


class _NeedsTree(Exception):
    """Aliases, keys that are no scalars and the like are only understood with the whole node tree."""


def _text(node):
    """A scalar's text; NULL for a null and for a list or mapping where a text belongs."""
    return node.value if isinstance(node, yaml.ScalarNode) and not _is_null(node) else None


def _is_null(node):
    # libyaml reports a plain scalar's style as '' and the pure-Python reader as None.
    return isinstance(node, yaml.ScalarNode) and not node.style and node.value in NULL_WORDS


def _repeated_key(keys):
    """What to report of a mapping's keys: the first that comes again, or None."""
    seen = set()
    for key in keys:
        label = key.value if isinstance(key, yaml.ScalarNode) else repr(key)
        if label in seen:
            return f"repeated key {label!r} at line {key.start_mark.line + 1}"
        seen.add(label)
    return None


def _check_keys(node, seen):
    """Raise on a mapping anywhere below `node` that repeats a key."""
    stack = [node]
    while stack:
        current = stack.pop()
        if id(current) in seen:
            continue
        seen.add(id(current))
        if isinstance(current, yaml.MappingNode):
            if repeated := _repeated_key([key for key, _ in current.value]):
                raise DocumentError(repeated)
            stack.extend(node for pair in current.value for node in pair)
        elif isinstance(current, yaml.SequenceNode):
            stack.extend(current.value)


def _mapping(node):
    return {k.value: v for k, v in node.value if isinstance(k, yaml.ScalarNode)}


def _item(node):
    """An item's fields, or None if it is not a mapping."""
    if not isinstance(node, yaml.MappingNode):
        return None
    fields = _mapping(node)
    item = {f: _text(fields.get(f)) for f in ITEM_TEXT_FIELDS}
    author = fields.get("author")
    # An author given as a plain name has none of the fields.
    parts = _mapping(author) if isinstance(author, yaml.MappingNode) else None
    item["author"] = None if parts is None else {f: _text(parts.get(f)) for f in AUTHOR_FIELDS}
    tags = fields.get("tags")
    if isinstance(tags, yaml.SequenceNode):
        item["tags"] = [_text(tag) for tag in tags.value]
    else:
        # A single tag needs no list.
        item["tags"] = None if tags is None or _is_null(tags) else [_text(tags)]
    return item


class _ItemReader:
    """Reads a document's events; `fields` has the values of the root mapping, with the list `feeds` as finished items."""

    def __init__(self, content):
        self.next = _Loader(content).get_event
        self.repeated = None
        self.fields = []
        self.next()
        if not isinstance(self.next(), yaml.DocumentStartEvent):
            raise _NeedsTree
        root = self.next()
        if not isinstance(root, yaml.MappingStartEvent) or root.anchor is not None:
            raise _NeedsTree
        keys = []
        while not isinstance(event := self.next(), yaml.MappingEndEvent):
            keys.append(self.key(event))
            event = self.next()
            if keys[-1].value == "feeds" and isinstance(event, yaml.SequenceStartEvent) and event.anchor is None:
                value = []
                while not isinstance(event := self.next(), yaml.SequenceEndEvent):
                    value.append(_item(self.node(event)))
            else:
                value = self.node(event)
            self.fields.append((keys[-1].value, value))
        self.check(keys)
        self.next()
        if not isinstance(self.next(), yaml.StreamEndEvent):
            raise _NeedsTree

    def key(self, event):
        if not isinstance(event, yaml.ScalarEvent):
            raise _NeedsTree
        return self.node(event)

    def check(self, keys):
        """Note a repeated key; an outer mapping, which ends later, goes before those within it."""
        if len({key.value for key in keys}) < len(keys):
            self.repeated = _repeated_key(keys)

    def node(self, event):
        if isinstance(event, yaml.AliasEvent) or event.anchor is not None:
            raise _NeedsTree
        if isinstance(event, yaml.ScalarEvent):
            return yaml.ScalarNode(event.tag, event.value, event.start_mark, event.end_mark, event.style)
        value = []
        if isinstance(event, yaml.SequenceStartEvent):
            while not isinstance(child := self.next(), yaml.SequenceEndEvent):
                value.append(self.node(child))
            return yaml.SequenceNode(event.tag, value)
        while not isinstance(child := self.next(), yaml.MappingEndEvent):
            key = self.key(child)
            value.append((key, self.node(self.next())))
        self.check([key for key, _ in value])
        return yaml.MappingNode(event.tag, value)


def _read_tree(content):
    """`fields` and `repeated` as in _ItemReader, from the whole node tree."""
    root = yaml.compose(content, Loader=_Loader)
    if not isinstance(root, yaml.MappingNode):
        return None, "document is not a mapping"
    fields = [(k.value, v) for k, v in root.value if isinstance(k, yaml.ScalarNode)]
    try:
        _check_keys(root, set())
    except DocumentError as exc:
        return fields, str(exc)
    return [(k, [_item(n) for n in v.value] if k == "feeds" and isinstance(v, yaml.SequenceNode) else v) for k, v in fields], None


def read_document(content: str) -> dict:
    """Read one file's text into {version_text, feeds, error}."""
    try:
        try:
            reader = _ItemReader(content)
            fields, repeated = reader.fields, reader.repeated
        except (_NeedsTree, RecursionError):
            fields, repeated = _read_tree(content)
    except yaml.YAMLError as exc:
        reason = str(exc).strip().splitlines()
        return {"version_text": None, "feeds": None, "error": "unreadable YAML: " + (reason[0] if reason else "error")}
    if fields is None:
        return {"version_text": None, "feeds": None, "error": repeated}
    versions = [value for key, value in fields if key == "version"]
    version_text = _text(versions[0]) if len(versions) == 1 else None
    try:
        if repeated:
            raise DocumentError(repeated)
        if not versions:
            raise DocumentError("missing version")
        if version_text is None:
            raise DocumentError("version is null or not a scalar")
        feeds = dict(fields).get("feeds")
        if feeds is None or _is_null(feeds):
            feeds = []
        elif not isinstance(feeds, list):
            raise DocumentError("feeds is not a list")
        elif None in feeds:
            raise DocumentError(f"feeds[{feeds.index(None)}] is not a mapping")
    except DocumentError as exc:
        return {"version_text": version_text, "feeds": None, "error": str(exc)}
    return {"version_text": version_text, "feeds": feeds, "error": None}
