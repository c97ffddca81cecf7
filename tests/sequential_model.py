"""A plain-Python model of the write calls, applied strictly one at a time.

The Spark operators decide whole request logs with joins and grouped
minimums; this model walks the same requests in ``seq`` order over Python
lists, the slow and obvious way, so tests can compare the two on real and
made-up tables.
"""

from __future__ import annotations

import re

WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_HEX36 = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_EMAIL = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$")


def trim(s):
    return None if s is None else s.strip(WHITE_SPACE)


def lower(s):
    return None if s is None else s.translate(str.maketrans("İΣ", "iσ")).lower()


def uuid(s):
    if s is None:
        return None
    if re.fullmatch(_HEX36, s) or re.fullmatch(r"\{" + _HEX36 + r"\}", s) \
            or re.fullmatch(r"(?i:urn:uuid:)" + _HEX36, s) or re.fullmatch(r"[0-9a-fA-F]{32}", s):
        h = re.sub(r"[{}\-]", "", re.sub(r"^(?i:urn:uuid:)", "", s)).lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    return None


def blank(s):
    return s is None or s == ""


def calls(api, kind):
    seen = {}
    for r in api:
        if r["kind"] == kind and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[k] for k in sorted(seen)]


def account_invalid(r):
    for c in ("username", "email", "password"):
        if blank(r[c]) or len(r[c]) > 255:
            return True
    return not _EMAIL.match(r["email"]) or any(ch in WHITE_SPACE for ch in r["email"])


def insert_users(api, users):
    names = {u["username"] for u in users}
    emails = {u["email"] for u in users}
    out = {}
    for r in calls(api, "insert_user"):
        if account_invalid(r):
            out[r["seq"]] = "invalid"
        elif r["username"] in names or r["email"] in emails:
            out[r["seq"]] = "conflict"
        else:
            out[r["seq"]] = "ok"
            names.add(r["username"])
            emails.add(r["email"])
    return out


def update_users(api, users):
    state = {u["id"]: dict(u) for u in users}
    out = {}
    for r in calls(api, "update_user"):
        uid = uuid(r["target_id"])
        if uid is None or account_invalid(r):
            out[r["seq"]] = "invalid"
        elif uid not in state:
            out[r["seq"]] = "not_found"
        elif any(o["username"] == r["username"] or o["email"] == r["email"]
                 for k, o in state.items() if k != uid):
            out[r["seq"]] = "conflict"
        else:
            out[r["seq"]] = "ok"
            state[uid].update(username=r["username"], email=r["email"], password=r["password"])
    return out


def _known(users):
    ids = {u["id"] for u in users}
    return lambda r: r["user_id"] is not None and r["user_id"] in ids


def delete_tasks_all_kinds(api, users, tasks, kind):
    """Outcomes of one delete kind; returns (outcomes, deleted task ids)."""
    known = _known(users)
    live = {(t["id"], t["user_id"]) for t in tasks if t["deleted_at"] is None}
    out, deleted = {}, set()
    for r in calls(api, kind):
        if not known(r):
            out[r["seq"]] = "unknown_user"
            continue
        if kind == "delete_task":
            tid = uuid(r["target_id"])
            if tid is None:
                out[r["seq"]] = "invalid"
            elif (tid, r["user_id"]) in live:
                live.discard((tid, r["user_id"]))
                deleted.add(tid)
                out[r["seq"]] = "ok"
            else:
                out[r["seq"]] = "not_found"
        elif kind == "delete_tasks":
            items = None if blank(r["ids"]) else [uuid(trim(x)) for x in r["ids"].split(",")]
            if items is None or any(x is None for x in items):
                out[r["seq"]] = "invalid"
                continue
            hit = [x for x in dict.fromkeys(items) if (x, r["user_id"]) in live]
            for x in hit:
                live.discard((x, r["user_id"]))
                deleted.add(x)
            out[r["seq"]] = "ok" if hit else "not_found"
        else:
            hit = [t for t in live if t[1] == r["user_id"]]
            for t in hit:
                live.discard(t)
                deleted.add(t[0])
            out[r["seq"]] = "ok" if hit else "not_found"
    return out, deleted


def insert_tags(api, users, tags):
    known = _known(users)
    taken = {(g["user_id"], g["name"]) for g in tags}
    out = {}
    for r in calls(api, "insert_tag"):
        name = trim(lower(r["name"])) if r["name"] is not None else None
        if not known(r):
            out[r["seq"]] = "unknown_user"
        elif blank(r["name"]) or blank(r["color"]) or len(name) > 255 or len(r["color"]) > 50:
            out[r["seq"]] = "invalid"
        elif (r["user_id"], name) in taken:
            out[r["seq"]] = "conflict"
        else:
            out[r["seq"]] = "ok"
            taken.add((r["user_id"], name))
    return out


def patch_tags(api, users, tags):
    known = _known(users)
    state = {}
    for g in tags:
        state.setdefault(g["id"], dict(g))
    out, after = {}, {}
    for r in calls(api, "patch_tag"):
        gid = uuid(r["target_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
            continue
        if gid is None:
            out[r["seq"]] = "invalid"
            continue
        g = state.get(gid)
        if g is None or g["deleted_at"] is not None or g["user_id"] != r["user_id"]:
            out[r["seq"]] = "not_found"
            continue
        name = trim(lower(r["name"])) if not blank(r["name"]) else g["name"]
        color = trim(r["color"]) if not blank(r["color"]) else g["color"]
        if any(o["user_id"] == g["user_id"] and o["name"] == name for k, o in state.items()
               if k != gid):
            out[r["seq"]] = "conflict"
        elif len(name) > 255 or len(color) > 50:
            out[r["seq"]] = "invalid"
        else:
            out[r["seq"]] = "ok"
            g.update(name=name, color=color)
            after[r["seq"]] = (name, color)
    return out, after


def insert_reminders(api, users, tasks, reminders):
    known = _known(users)
    live = {(t["id"], t["user_id"]) for t in tasks if t["deleted_at"] is None}
    slots = {(m["task_id"], m["user_id"], m["type"], m["remind_at"]) for m in reminders}
    out = {}
    for r in calls(api, "insert_reminder"):
        tid = uuid(r["task_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
        elif tid is None or r["type"] not in ("before_due", "due_now") or r["remind_at"] is None:
            out[r["seq"]] = "invalid"
        elif (tid, r["user_id"]) not in live:
            out[r["seq"]] = "not_found"
        elif r["remind_at"] < r["received_at"]:
            out[r["seq"]] = "invalid"
        elif (tid, r["user_id"], r["type"], r["remind_at"]) in slots:
            out[r["seq"]] = "conflict"
        else:
            out[r["seq"]] = "ok"
            slots.add((tid, r["user_id"], r["type"], r["remind_at"]))
    return out


def patch_reminders(api, users, tasks, reminders):
    known = _known(users)
    live = {(t["id"], t["user_id"]) for t in tasks if t["deleted_at"] is None}
    state = {m["id"]: dict(m) for m in reminders}
    out, after = {}, {}
    for r in calls(api, "patch_reminder"):
        rid = uuid(r["target_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
            continue
        if rid is None or not (blank(r["type"]) or r["type"] in ("before_due", "due_now")):
            out[r["seq"]] = "invalid"
            continue
        m = state.get(rid)
        if m is None or m["user_id"] != r["user_id"] or (m["task_id"], m["user_id"]) not in live:
            out[r["seq"]] = "not_found"
            continue
        if r["remind_at"] is not None and r["remind_at"] < r["received_at"]:
            out[r["seq"]] = "invalid"
            continue
        typ = r["type"] if not blank(r["type"]) else m["type"]
        at = r["remind_at"] if r["remind_at"] is not None else m["remind_at"]
        slot = (m["task_id"], m["user_id"], typ, at)
        if any((o["task_id"], o["user_id"], o["type"], o["remind_at"]) == slot
               for k, o in state.items() if k != rid):
            out[r["seq"]] = "conflict"
        else:
            out[r["seq"]] = "ok"
            m.update(type=typ, remind_at=at)
            after[r["seq"]] = (typ, at)
    return out, after


def owned_reminder_kind(api, users, reminders, kind):
    known = _known(users)
    state = {m["id"]: dict(m) for m in reminders}
    out = {}
    for r in calls(api, kind):
        rid = uuid(r["target_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
            continue
        if rid is None:
            out[r["seq"]] = "invalid"
            continue
        m = state.get(rid)
        if m is None or m["user_id"] != r["user_id"] or (kind == "cancel_reminder"
                                                         and m["status"] != "pending"):
            out[r["seq"]] = "not_found"
            continue
        out[r["seq"]] = "ok"
        if kind == "delete_reminder":
            del state[rid]
        else:
            m["status"] = "cancelled"
    return out


def link_kind(api, users, tasks, tags, links, kind):
    known = _known(users)
    live_t = {(t["id"], t["user_id"]) for t in tasks if t["deleted_at"] is None}
    live_g = {(g["id"], g["user_id"]) for g in tags if g["deleted_at"] is None}
    rows = [(x["task_id"], x["tag_id"], x["user_id"]) for x in links]
    out = {}
    for r in calls(api, kind):
        tid, gid = uuid(r["task_id"]), uuid(r["tag_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
        elif tid is None or gid is None:
            out[r["seq"]] = "invalid"
        elif (tid, r["user_id"]) not in live_t or (gid, r["user_id"]) not in live_g:
            out[r["seq"]] = "not_found"
        elif kind == "attach_tag":
            if any(x[0] == tid and x[1] == gid for x in rows):
                out[r["seq"]] = "conflict"
            else:
                out[r["seq"]] = "ok"
                rows.append((tid, gid, r["user_id"]))
        else:
            hit = [x for x in rows if x == (tid, gid, r["user_id"])]
            if hit:
                out[r["seq"]] = "ok"
                rows = [x for x in rows if x != (tid, gid, r["user_id"])]
            else:
                out[r["seq"]] = "not_found"
    return out


def patch_tasks(api, users, tasks):
    known = _known(users)
    state = {}
    for t in tasks:
        state.setdefault(t["id"], dict(t))
    out, after = {}, {}
    for r in calls(api, "patch_task"):
        tid = uuid(r["target_id"])
        if not known(r):
            out[r["seq"]] = "unknown_user"
            continue
        if tid is None or (r["priority"] is not None and r["priority"] not in ("low", "medium", "high")) \
                or (r["due_at"] is not None and r["due_at"] < r["received_at"]):
            out[r["seq"]] = "invalid"
            continue
        t = state.get(tid)
        if t is None or t["deleted_at"] is not None or t["user_id"] != r["user_id"]:
            out[r["seq"]] = "not_found"
            continue
        out[r["seq"]] = "ok"
        for c in ("title", "description"):
            if not blank(r[c]):
                t[c] = r[c]
        for c in ("priority", "due_at"):
            if r[c] is not None:
                t[c] = r[c]
        after[r["seq"]] = (t["title"], t["description"], t["priority"], t["due_at"])
    return out, after
