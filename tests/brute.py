"""Plain-Python versions of the sync rules, applied row by row, to check the Spark plans."""

from __future__ import annotations

import pyarrow.parquet as pq

PAYLOAD = ["name", "youtube_url", "description", "author_name", "author_wikipedia_fr_url"]
FEED = ["resource_name", "slug", "yaml_position", *PAYLOAD, "tags"]


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def change_rules(row):
    op = (row["op"] or "").strip(" \t\n\r\f\v").lower()
    broken = []
    if op not in ("upsert", "delete"):
        broken.append("unknown_op")
    slug = row["slug"]
    if slug is None:
        broken.append("slug_missing")
    elif len(slug) > 100:
        broken.append("slug_too_long")
    if op == "upsert":
        if row["name"] is None:
            broken.append("name_missing")
        elif len(row["name"]) > 100:
            broken.append("name_too_long")
        for col, limit, rule in [
            ("youtube_url", 2000, "youtube_url_too_long"),
            ("author_name", 200, "author_name_too_long"),
            ("author_wikipedia_fr_url", 2000, "author_url_too_long"),
        ]:
            if row[col] is not None and len(row[col]) > limit:
                broken.append(rule)
        if row["tag_names"] is not None and any(t is None for t in row["tag_names"]):
            broken.append("null_tag")
    return op, broken


def apply_changes(folder):
    """(feeds, dictionary, states) after applying the whole change log, one change at a time."""
    changes = {}
    for row in load(folder, "feed_changes"):
        changes.setdefault(row["seq"], row)
    feeds = {(r["resource_name"], r["slug"]): r for r in load(folder, "feed_rows")}
    tags = {r["id"]: dict(r) for r in load(folder, "feed_tags")}
    states = {r["resource_name"]: r["version_datetime"] for r in load(folder, "resource_states")}
    valid = []
    for seq in sorted(changes):
        op, broken = change_rules(changes[seq])
        if not broken:
            valid.append(dict(changes[seq], op=op))
    lowest = {}
    for i in sorted(tags):
        lowest.setdefault(tags[i]["name"], i)
    top = max(tags, default=0)
    for row in valid:
        if row["op"] == "upsert":
            for name in row["tag_names"] or []:
                if name not in lowest:
                    top += 1
                    lowest[name] = top
                    tags[top] = {"id": top, "name": name, "feed_counts": 0}
    touched = set()
    by_key = {}
    for row in valid:
        key = (row["resource_name"], row["slug"])
        by_key.setdefault(key, []).append(row)
        if key in feeds:
            touched.update(feeds[key]["tags"] or [])
        if row["op"] == "upsert":
            touched.update(lowest[n] for n in row["tag_names"] or [])
    stamps = {}
    result = dict(feeds)
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["change_ts"], r["seq"]))
        exists = key in feeds
        for row in rows:
            if row["op"] == "upsert" or exists:
                stamps[key[0]] = max(stamps.get(key[0], row["change_ts"]), row["change_ts"])
            exists = row["op"] == "upsert"
        last = rows[-1]
        if last["op"] == "delete":
            result.pop(key, None)
        else:
            result[key] = {
                "resource_name": key[0],
                "slug": key[1],
                "yaml_position": last["yaml_position"],
                **{c: last[c] for c in PAYLOAD},
                "tags": [lowest[n] for n in last["tag_names"] or []],
            }
    for i in touched | {i for i in tags if i > max((r["id"] for r in load(folder, "feed_tags")), default=0)}:
        if i in tags:
            tags[i]["feed_counts"] = sum(1 for f in result.values() if i in (f["tags"] or []))
    for name, ts in stamps.items():
        states[name] = max(states.get(name, ts), ts)
    return result, tags, states


def delete_tags(folder):
    known = {r["id"]: r for r in load(folder, "feed_tags")}
    deleted = {}
    for r in load(folder, "tag_deletes"):
        if r["id"] in known:
            deleted[r["id"]] = min(deleted.get(r["id"], r["requested_at"]), r["requested_at"])
    states = {r["resource_name"]: r["version_datetime"] for r in load(folder, "resource_states")}
    feeds = []
    for f in load(folder, "feed_rows"):
        tags = f["tags"]
        if tags is not None:
            for i in set(tags) & set(deleted):
                ts = deleted[i]
                states[f["resource_name"]] = max(states.get(f["resource_name"], ts), ts)
            tags = [i for i in tags if i not in deleted]
        feeds.append(dict(f, tags=tags))
    dictionary = [r for i, r in known.items() if i not in deleted]
    return feeds, dictionary, states


def tag_counts(folder):
    feeds = load(folder, "feed_rows")
    return {
        r["id"]: (r["name"], sum(1 for f in feeds if r["id"] in (f["tags"] or [])))
        for r in load(folder, "feed_tags")
    }


def version_text(ts):
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    return text + ts.strftime(".%f") if ts.microsecond else text


def export_plain(folder):
    names = {r["id"]: r["name"] for r in load(folder, "feed_tags")}
    feeds = load(folder, "feed_rows")
    out = {}
    for state in load(folder, "resource_states"):
        mine = [f for f in feeds if f["resource_name"] == state["resource_name"]]
        mine.sort(key=lambda f: (f["yaml_position"] is None, f["yaml_position"] or 0, f["slug"]))
        head = f"version: {version_text(state['version_datetime'])}\nfeeds:"
        if not mine:
            out[state["resource_name"]] = head + " []"
            continue
        text = head + "\n"
        for f in mine:
            tags = ", ".join(names.get(i) or "" for i in f["tags"] or [])
            text += (
                f"  - slug: {f['slug']}\n    name: {f['name'] or ''}\n    youtube_url: {f['youtube_url'] or ''}\n"
                f"    author:\n      name: {f['author_name'] or ''}\n"
                f"      wikipedia_fr_url: {f['author_wikipedia_fr_url'] or ''}\n"
                f"    tags: [{tags}]\n    description: |\n      "
                + (f["description"] or "").replace("\n", "\n      ")
                + "\n"
            )
        out[state["resource_name"]] = text.strip()
    return out


ITEM_RULES = [("slug", 100), ("name", 100), ("youtube_url", 2000), ("author_name", 200), ("author_wikipedia_fr_url", 2000)]


def item_rows(doc):
    out = []
    for pos, item in enumerate(doc["feeds"] or []):
        author = item["author"] or {}
        out.append(
            {
                "resource_name": doc["resource_name"],
                "slug": item["slug"],
                "yaml_position": pos,
                "name": item["name"],
                "youtube_url": item["youtube_url"],
                "description": item["description"],
                "author_name": author.get("name"),
                "author_wikipedia_fr_url": author.get("wikipedia_fr_url"),
                "tag_names": list(item["tags"] or []),
            }
        )
    return out


def document_valid(doc):
    if doc["error"] is not None:
        return False
    if doc["resource_name"] is not None and len(doc["resource_name"]) > 100:
        return False
    for item in item_rows(doc):
        if item["slug"] is None or item["name"] is None or any(t is None for t in item["tag_names"]):
            return False
        if any(item[c] is not None and len(item[c]) > limit for c, limit in ITEM_RULES):
            return False
    return True


def import_documents(folder, documents, landing_order=False):
    """(decisions, feeds, dictionary, states) of an import of parsed `documents` (read_documents rows).

    With landing_order, files are applied one by one in (modified_at, path)
    order against the version current at that point; otherwise each is
    gated against the stored version and winners go by (version, path, position).
    """
    landed = {r["path"]: r["modified_at"] for r in load(folder, "yaml_files")}
    feeds = {(r["resource_name"], r["slug"]): r for r in load(folder, "feed_rows")}
    stored_tags = {r["id"]: dict(r) for r in load(folder, "feed_tags")}
    tags = {i: dict(r) for i, r in stored_tags.items()}
    stored = {r["resource_name"]: r["version_datetime"] for r in load(folder, "resource_states")}
    current = dict(stored)
    decisions = {}
    order = sorted(documents, key=lambda d: (landed[d["path"]], d["path"]))
    for doc in order:
        gate = current if landing_order else stored
        have = gate.get(doc["resource_name"])
        if not document_valid(doc):
            status = "invalid"
        elif have is None or have <= doc["version"]:
            status = "accepted"
            if landing_order:
                current[doc["resource_name"]] = doc["version"]
        else:
            status = "conflict"
        decisions[doc["path"]] = (doc["resource_name"], doc["version"], have, status)
    accepted = [d for d in documents if decisions[d["path"]][3] == "accepted"]
    if landing_order:
        accepted.sort(key=lambda d: (landed[d["path"]], d["path"]))
        name_key = lambda d, i: (landed[d["path"]], d["path"], i["yaml_position"])
        win_key = name_key
    else:
        name_key = lambda d, i: (d["version"], d["resource_name"], d["path"], i["yaml_position"])
        win_key = lambda d, i: (d["version"], d["path"], i["yaml_position"])
    occurrences = sorted(((name_key(d, i), i) for d in accepted for i in item_rows(d)), key=lambda p: p[0])
    lowest = {}
    for i in sorted(tags):
        lowest.setdefault(tags[i]["name"], i)
    top = max(tags, default=0)
    new_ids = set()
    for _, item in occurrences:
        for name in item["tag_names"]:
            if name not in lowest:
                top += 1
                lowest[name] = top
                new_ids.add(top)
                tags[top] = {"id": top, "name": name, "feed_counts": 0}
    winners = {}
    steps = {}
    for d in accepted:
        for item in item_rows(d):
            key = (item["resource_name"], item["slug"])
            row = {c: item[c] for c in FEED if c != "tags"}
            row["tags"] = [lowest[n] for n in item["tag_names"]]
            k = win_key(d, item)
            if key not in winners or winners[key][0] < k:
                winners[key] = (k, row)
            per_file = steps.setdefault(key, {})
            f = (landed[d["path"]], d["path"])
            if f not in per_file or per_file[f]["yaml_position"] < row["yaml_position"]:
                per_file[f] = row
    result = dict(feeds)
    touched = set(new_ids)
    for key, (_, row) in winners.items():
        result[key] = row
    if landing_order:
        for key, per_file in steps.items():
            prev = feeds[key]["tags"] if key in feeds else None
            first = key not in feeds
            for f in sorted(per_file):
                cur = per_file[f]["tags"]
                if first or prev != cur:
                    touched.update(prev or [])
                    touched.update(cur or [])
                first = False
                prev = cur
    else:
        for key, (_, row) in winners.items():
            old = feeds[key]["tags"] if key in feeds else None
            if key not in feeds or old != row["tags"]:
                touched.update(old or [])
                touched.update(row["tags"] or [])
    for i in touched:
        if i in tags:
            tags[i]["feed_counts"] = sum(1 for f in result.values() if i in (f["tags"] or []))
    states = dict(stored)
    for d in accepted:
        states[d["resource_name"]] = max(states.get(d["resource_name"], d["version"]), d["version"])
    return decisions, result, tags, states


CONTENT = [*PAYLOAD, "tag_names"]


def stored_view(folder):
    names = {r["id"]: r["name"] for r in load(folder, "feed_tags")}
    out = {}
    for r in load(folder, "feed_rows"):
        out[r["resource_name"], r["slug"]] = {c: r[c] for c in ["yaml_position", *PAYLOAD]} | {"tag_names": [names.get(i) for i in r["tags"] or []]}
    return out


def valid_changes(folder):
    changes = {r["seq"]: r for r in load(folder, "feed_changes")}
    checked = [(r, *change_rules(r)) for r in changes.values()]
    return [dict(r, op=op) for r, op, broken in checked if not broken]


def replay(folder, documents):
    """Files and edits applied one event at a time: (feeds, states, verdicts, overwritten edits, origins of values)."""
    landed = {r["path"]: r["modified_at"] for r in load(folder, "yaml_files")}
    feeds = stored_view(folder)
    current = {r["resource_name"]: r["version_datetime"] for r in load(folder, "resource_states")}
    origins = {key: {c: ("stored", None, None, None) for c in CONTENT} for key in feeds}
    events = [((r["change_ts"], 0, r["seq"], ""), r) for r in valid_changes(folder)]
    events += [((landed[d["path"]], 1, 0, d["path"]), d) for d in documents if document_valid(d)]
    verdicts, overwritten, last_edit = {}, set(), {}

    def write(key, row, origin):
        old = feeds.get(key)
        feeds[key] = {c: row[c] for c in ["yaml_position", *PAYLOAD]} | {"tag_names": list(row["tag_names"] or [])}
        mine = origins.setdefault(key, {})
        for c in CONTENT:
            if old is None or old[c] != feeds[key][c]:
                mine[c] = origin

    for (time, kind, _, _), e in sorted(events, key=lambda pair: pair[0]):
        name = e["resource_name"]
        if kind:
            if name in current and current[name] > e["version"]:
                verdicts[e["path"]] = "conflict"
                continue
            verdicts[e["path"]] = "accepted"
            current[name] = e["version"]
            for key, item in {(name, i["slug"]): i for i in item_rows(e)}.items():
                write(key, item, ("document", e["path"], None, time))
                edit = last_edit.pop(key, None)
                if edit is not None:
                    seq, ts, op, row = edit
                    differing = [] if op == "delete" else sorted(c for c in CONTENT if row[c] != feeds[key][c])
                    if op == "delete" or differing:
                        overwritten.add((seq, *key, ts, op, e["path"], tuple(differing)))
            continue
        key = (name, e["slug"])
        if e["op"] == "delete":
            if key not in feeds:
                continue
            del feeds[key], origins[key]
            last_edit[key] = (e["seq"], time, "delete", None)
        else:
            write(key, e, ("edit", None, e["seq"], time))
            last_edit[key] = (e["seq"], time, "upsert", feeds[key])
        current[name] = max(current.get(name, time), time)
    return feeds, current, verdicts, overwritten, origins


def feed_history(folder):
    """Per key, the list of (valid_from, valid_to, state)."""
    states = {key: [[None, None, row]] for key, row in stored_view(folder).items()}
    for e in sorted(valid_changes(folder), key=lambda r: (r["change_ts"], r["seq"])):
        mine = states.setdefault((e["resource_name"], e["slug"]), [])
        open_state = mine[-1] if mine and not mine[-1][3:] else None
        row = None if e["op"] == "delete" else {c: e[c] for c in ["yaml_position", *PAYLOAD]} | {"tag_names": list(e["tag_names"] or [])}
        if open_state is not None and open_state[2] != row:
            open_state[1] = e["change_ts"]
            open_state.append("ended")
        if row is not None and (open_state is None or open_state[2] != row):
            mine.append([e["change_ts"], None, row])
    return {(*key, n): tuple(s[:3]) for key, mine in states.items() for n, s in enumerate(mine, 1)}
