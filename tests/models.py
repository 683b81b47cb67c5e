"""Row-at-a-time models of the change jobs, used as brute-force references.

Each model reads the tables with DuckDB, applies the requests one by one in
seq order exactly as the rules read, and returns the per-request report as a
list of tuples in the job's column order.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

MISSING = object()


def table(root: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def requests(root: str, routes) -> list[dict]:
    """Distinct requests of the routes, in seq order, with the parsed body."""
    seen = {}
    for r in table(root, "api_requests"):
        if routes is None or r["route"] in routes:
            seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = dict(seen[seq])
        r["malformed"], r["obj"] = parse(r["body"])
        out.append(r)
    return out


def parse(body):
    if body is None:
        return False, {}
    try:
        obj = json.loads(body)
    except ValueError:
        return True, {}
    if not isinstance(obj, dict):
        return True, {}
    return False, obj


def falsy(obj, name):
    v = obj.get(name, MISSING)
    return v is MISSING or v is None or v is False or v == "" or (
        isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0)


def as_int(v):
    if v is None or v is MISSING or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if v == int(v) else None
    if isinstance(v, str) and re.fullmatch(r"\s*-?\d+\s*", v):
        return int(v)
    return None


def as_str(v):
    if v is None or v is MISSING:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def as_dec(v, places=2):
    if v is None or v is MISSING or isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    return d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def path_id(path):
    seg = path.split("?")[0].rsplit("/", 1)[-1]
    return int(seg) if seg.isdigit() else None


def query_id(path):
    if "?" not in path:
        return None
    m = re.search(r"[?&]id=([^&#]*)", path)
    return int(m.group(1)) if m and m.group(1).isdigit() else None


# ---------------------------------------------------------------- accounts

def register_users(root):
    accounts = table(root, "accounts")
    emails = {a["email"] for a in accounts if a["email"] is not None}
    phones = {a["phone"] for a in accounts if a["phone"] is not None}
    out = []
    for r in requests(root, {"POST /login/signup", "POST /login/add_user"}):
        o = r["obj"]
        email, phone, gender, name = (as_str(o.get(k)) for k in ("email", "phone", "gender", "name"))
        role = "customer" if r["route"] == "POST /login/signup" else (as_str(o.get("role")) or "customer")
        if r["malformed"]:
            out.append((r["seq"], False, "malformed", email, phone, None)); continue
        if (email is not None and email in emails) or (phone is not None and phone in phones):
            out.append((r["seq"], False, "taken", email, phone, None)); continue
        bad = (email is None or phone is None or gender is None or gender not in ("Male", "Female", "Others")
               or (name is not None and len(name) > 100) or len(email) > 100 or len(phone) > 20 or len(role) > 20)
        if bad:
            out.append((r["seq"], False, "invalid", email, phone, None)); continue
        emails.add(email); phones.add(phone)
        out.append((r["seq"], True, None, email, phone, role))
    return out


def create_carts(root):
    users = {a["id"] for a in table(root, "accounts")}
    owners = {c["user_id"] for c in table(root, "carts")}
    out = []
    for r in requests(root, {"POST /cart"}):
        uid = as_int(r["obj"].get("user_id"))
        if r["malformed"]:
            out.append((r["seq"], uid, False, "malformed"))
        elif uid not in users:
            out.append((r["seq"], uid, False, "unknown_user"))
        elif uid in owners:
            out.append((r["seq"], uid, False, "exists"))
        else:
            owners.add(uid); out.append((r["seq"], uid, True, None))
    return out


ADDRESS_FIELDS = ("user_id", "full_name", "phone_no", "address_line", "city", "state", "country", "postal_code")


def create_addresses(root):
    users = {a["id"] for a in table(root, "accounts")}
    stored = {tuple(a[f] for f in ADDRESS_FIELDS) for a in table(root, "addresses")}
    out = []
    for r in requests(root, {"POST /address"}):
        o = r["obj"]
        uid = as_int(o.get("user_id"))
        key = (uid,) + tuple(as_str(o.get(f)) for f in ADDRESS_FIELDS[1:])
        if r["malformed"]:
            out.append((r["seq"], uid, False, "malformed"))
        elif any(falsy(o, f) for f in ADDRESS_FIELDS):
            out.append((r["seq"], uid, False, "missing_field"))
        elif key in stored:
            out.append((r["seq"], uid, False, "exists"))
        elif uid not in users:
            out.append((r["seq"], uid, False, "unknown_user"))
        else:
            stored.add(key); out.append((r["seq"], uid, True, None))
    return out


def set_default_address(root):
    addrs = {a["id"]: dict(a) for a in table(root, "addresses")}
    for r in requests(root, {"PUT /address/default/:id"}):
        aid, uid = path_id(r["path"]), as_int(r["obj"].get("user_id"))
        if r["malformed"] or aid not in addrs or addrs[aid]["user_id"] != uid or uid is None:
            continue
        for a in addrs.values():
            if a["user_id"] == uid:
                a["is_default"] = a["id"] == aid
    return [(a["id"], a["user_id"], a["is_default"]) for a in addrs.values()]


def delete_addresses(root):
    addrs = {a["id"]: dict(a) for a in table(root, "addresses")}
    for r in requests(root, {"DELETE /address/delete/:id"}):
        aid = path_id(r["path"])
        if r["malformed"] or aid not in addrs:
            continue
        gone = addrs.pop(aid)
        if gone["is_default"] is True and gone["user_id"] is not None:
            rest = sorted(i for i, a in addrs.items() if a["user_id"] == gone["user_id"])
            if rest:
                addrs[rest[0]]["is_default"] = True
    return [(a["id"], a["user_id"], a["is_default"]) for a in addrs.values()]


def audit_otp(root, minutes=5):
    by_email = {}
    for a in sorted(table(root, "accounts"), key=lambda a: a["id"]):
        if a["email"] is not None:
            by_email.setdefault(a["email"], a["id"])
    state = {a["id"]: [a["otp_code"], a["otp_expires_at"]] for a in table(root, "accounts")}
    out = []
    for r in requests(root, {"POST /login/request-otp", "POST /login/verify-otp"}):
        op = "issue" if r["route"] == "POST /login/request-otp" else "verify"
        email, otp = as_str(r["obj"].get("email")), as_str(r["obj"].get("otp"))
        if r["malformed"]:
            out.append((r["seq"], op, email, "malformed")); continue
        acc = by_email.get(email)
        if acc is None:
            out.append((r["seq"], op, email, "unknown_user")); continue
        if op == "issue":
            state[acc] = [otp, r["ts"] + dt.timedelta(minutes=minutes)]
            out.append((r["seq"], op, email, "issued")); continue
        code, exp = state[acc]
        if code is None or exp is None or r["ts"] > exp:
            out.append((r["seq"], op, email, "expired"))
        elif otp == code:
            state[acc] = [None, None]; out.append((r["seq"], op, email, "success"))
        else:
            out.append((r["seq"], op, email, "invalid"))
    return out


# ---------------------------------------------------------------- orders

MOVES = {"initiated": {"shipped", "delivered", "canceled"}, "shipped": {"delivered", "canceled"},
         "delivered": {"return"}}
TARGETS = {"initiated", "shipped", "delivered", "canceled", "return"}


def replay_order_status(root):
    status = {}
    for o in table(root, "order_headers"):
        status.setdefault(o["id"], o["status"])
    out = []
    for r in requests(root, {"PUT /orders/status/:order_id"}):
        oid = path_id(r["path"])
        to = as_str(r["obj"].get("status")) if not r["malformed"] else None
        frm = status.get(oid) if oid in status else None
        if r["malformed"]:
            out.append((r["seq"], oid, frm, None, False, "malformed"))
        elif to not in TARGETS:
            out.append((r["seq"], oid, frm, to, False, "bad_target"))
        elif oid not in status:
            out.append((r["seq"], oid, None, to, False, "not_found"))
        elif to not in MOVES.get(frm, set()):
            out.append((r["seq"], oid, frm, to, False, "illegal_move"))
        else:
            status[oid] = to; out.append((r["seq"], oid, frm, to, True, None))
    return out


def checkout_orders(root):
    users = {a["id"] for a in table(root, "accounts")}
    addrs = {a["id"] for a in table(root, "addresses")}
    prods = {p["id"] for p in table(root, "products")}
    out = []
    for r in requests(root, {"POST /orders/checkout"}):
        o = r["obj"]
        uid = as_int(o.get("user_id"))
        if r["malformed"]:
            out.append((r["seq"], uid, False, "malformed", 0, None)); continue
        items = o.get("items", MISSING)
        total = as_dec(o.get("total"))
        pm = o.get("payment_method")
        if (total is None or pm not in ("phonepe", "cod") or not isinstance(items, list)
                or any(not isinstance(i, dict) or as_int(i.get("quantity")) is None or as_dec(i.get("price")) is None
                       for i in items)):
            out.append((r["seq"], uid, False, "invalid", 0, None)); continue
        aid = as_int(o.get("address_id"))
        if (uid not in users or (aid is not None and aid not in addrs)
                or any(as_int(i.get("product_id")) not in prods for i in items)):
            out.append((r["seq"], uid, False, "unknown_ref", 0, None)); continue
        out.append((r["seq"], uid, True, None, len(items), "initiated" if pm == "phonepe" else "pending"))
    return out


def verify_payments(root, key="demo-shop-gateway-key"):
    orders = {o["id"] for o in table(root, "order_headers")}
    out = []
    for r in requests(root, {"POST /api/payments/verify"}):
        o = r["obj"]
        oid = as_int(o.get("order_id"))
        go, gp, sig = (as_str(o.get(k)) for k in ("razorpay_order_id", "razorpay_payment_id", "razorpay_signature"))
        valid = False
        if None not in (go, gp, sig):
            valid = hmac.new(key.encode(), f"{go}|{gp}".encode(), hashlib.sha256).hexdigest() == sig
        if r["malformed"]:
            out.append((r["seq"], oid, valid, False, "malformed", False))
        elif not valid:
            out.append((r["seq"], oid, valid, False, "invalid_signature", False))
        elif oid not in orders:
            out.append((r["seq"], oid, valid, False, "unknown_order", False))
        else:
            out.append((r["seq"], oid, valid, True, None, True))
    return out


ORDER_STATUSES = {"initiated", "processed", "shipped", "delivered", "canceled", "return"}
PAYMENT_STATUSES = {"pending", "success", "failed", "initiated", "refunded"}


def apply_gateway_status(root):
    orders_by_ref, pays_by_ref = {}, {}
    for o in table(root, "order_headers"):
        if o["phonepe_order_id"] is not None:
            orders_by_ref.setdefault(o["phonepe_order_id"], []).append(o["id"])
    for p in table(root, "payments"):
        if p["transaction_id"] is not None:
            pays_by_ref.setdefault(p["transaction_id"], []).append(p["id"])
    result = {}
    for r in requests(root, {"POST /orders/phonepe/webhook", "POST /api/status/:txnId"}):
        if r["malformed"]:
            continue
        webhook = r["route"] == "POST /orders/phonepe/webhook"
        ref = as_str(r["obj"].get("orderId")) if webhook else r["path"].split("?")[0][len("/api/status/"):]
        st = as_str(r["obj"].get("status"))
        st = st.lower() if st is not None else None
        if st in ORDER_STATUSES:
            for i in orders_by_ref.get(ref, []):
                result[("order", i)] = (st, r["seq"])
        if not webhook and st in PAYMENT_STATUSES:
            for i in pays_by_ref.get(ref, []):
                result[("payment", i)] = (st, r["seq"])
    return [(e, i, s, q) for (e, i), (s, q) in result.items()]


def submit_reviews(root):
    heads = {o["id"]: o for o in table(root, "order_headers")}
    lines = {(l["order_id"], l["product_id"]) for l in table(root, "order_lines")}
    out = []
    for r in requests(root, {"POST /review"}):
        o = r["obj"]
        uid, oid, pid = (as_int(o.get(k)) for k in ("user_id", "order_id", "product_id"))
        if r["malformed"]:
            out.append((r["seq"], uid, pid, False, "malformed", None)); continue
        if falsy(o, "user_id") or falsy(o, "order_id") or falsy(o, "product_id") or "rating" not in o:
            out.append((r["seq"], uid, pid, False, "missing_field", None)); continue
        raw = o["rating"]
        rating = None
        if raw is not None:
            rating = as_dec(raw, 20)
            if rating is None or rating < 0 or rating > 5:
                out.append((r["seq"], uid, pid, False, "invalid_rating", None)); continue
        h = heads.get(oid)
        if h is None or h["user_id"] != uid or h["status"] != "delivered" or (oid, pid) not in lines:
            out.append((r["seq"], uid, pid, False, "not_eligible", None)); continue
        out.append((r["seq"], uid, pid, True, None,
                    None if rating is None else rating.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)))
    return out


def delete_orders_cascade(root):
    orders = {o["id"] for o in table(root, "order_headers")}
    lines, pays = {}, {}
    for l in table(root, "order_lines"):
        lines[l["order_id"]] = lines.get(l["order_id"], 0) + 1
    for p in table(root, "payments"):
        pays[p["order_id"]] = pays.get(p["order_id"], 0) + 1
    out = []
    for r in requests(root, {"DELETE /orders/:id"}):
        oid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], oid, False, "malformed", 0, 0))
        elif oid not in orders:
            out.append((r["seq"], oid, False, "not_found", 0, 0))
        else:
            orders.discard(oid)
            out.append((r["seq"], oid, True, None, lines.get(oid, 0), pays.get(oid, 0)))
    return out


# ---------------------------------------------------------------- catalog

def create_categories(root):
    cats = table(root, "categories")
    names = {c["name"] for c in cats}
    ids = {c["id"] for c in cats}
    out = []
    for r in requests(root, {"POST /categories"}):
        o = r["obj"]
        name = as_str(o.get("name"))
        parent = None if falsy(o, "parent_id") else as_int(o.get("parent_id"))
        if r["malformed"]:
            out.append((r["seq"], name, False, "malformed"))
        elif name is None or len(name) > 100:
            out.append((r["seq"], name, False, "invalid"))
        elif name in names:
            out.append((r["seq"], name, False, "exists"))
        elif parent is not None and parent not in ids:
            out.append((r["seq"], name, False, "unknown_parent"))
        else:
            names.add(name); out.append((r["seq"], name, True, None))
    return out


def _is_image(name, mime):
    m = re.match(r"^.+(\.[^.]*)$", name or "", re.S)
    ext = m.group(1).lower() if m else ""
    pat = re.compile("jpeg|jpg|png|gif")
    return bool(pat.search(ext)) and mime is not None and bool(pat.search(mime))


def register_media(root):
    prods = {p["id"]: p for p in table(root, "products")}
    cats = {c["id"]: c for c in table(root, "categories")}
    out = []
    for r in requests(root, {"POST /product-images/upload/:product_id"}):
        pid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], pid, False, "malformed", None, 0)); continue
        files = r["obj"].get("files")
        if not isinstance(files, list) or not files:
            out.append((r["seq"], pid, False, "no_files", None, 0)); continue
        p = prods.get(pid)
        cat = cats.get(p["category_id"]) if p is not None else None
        reason = None
        for i, f in enumerate(files):
            f = f if isinstance(f, dict) else {}
            if not _is_image(as_str(f.get("originalname")), as_str(f.get("mimetype"))):
                reason = "not_image"
            elif cat is None:
                reason = "no_category"
            elif i >= 6:
                reason = "too_many_files"
            if reason:
                break
        if reason:
            out.append((r["seq"], pid, False, reason, None, 0)); continue
        folder = "/uploads/" + re.sub(r"[\s   -     　﻿]+", "_",
                                      cat["name"]) + "/" + str(pid)
        out.append((r["seq"], pid, True, None, folder, len(files)))
    return out


def delete_products_cascade(root):
    prods = {p["id"] for p in table(root, "products")}
    refs = {c["product_id"] for c in table(root, "cart_items")} | {v["product_id"] for v in table(root, "reviews")}
    imgs = {}
    for i in table(root, "product_images"):
        imgs[i["product_id"]] = imgs.get(i["product_id"], 0) + 1
    out = []
    for r in requests(root, {"DELETE /product/products/:id"}):
        pid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], pid, False, "malformed", 0))
        elif pid not in prods:
            out.append((r["seq"], pid, False, "not_found", 0))
        elif pid in refs:
            out.append((r["seq"], pid, False, "blocked", 0))
        else:
            prods.discard(pid); out.append((r["seq"], pid, True, None, imgs.get(pid, 0)))
    return out


def delete_category_tree(root):
    cats = {c["id"]: c["parent_id"] for c in table(root, "categories")}
    remaining = set(cats)
    out = []
    for r in requests(root, {"DELETE /categories/:id"}):
        cid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], cid, False, "malformed", 0)); continue
        if cid not in remaining:
            out.append((r["seq"], cid, False, "not_found", 0)); continue
        removed = set()
        for c in list(remaining):
            node, seen = c, set()
            while node is not None and node not in seen and node in cats:
                if node == cid:
                    removed.add(c); break
                seen.add(node)
                node = cats[node]
        remaining -= removed
        out.append((r["seq"], cid, True, None, len(removed)))
    return out


def delete_users_cascade(root):
    users = {a["id"] for a in table(root, "accounts")}
    reviewers = {v["user_id"] for v in table(root, "reviews")}
    orders = {}
    for o in table(root, "order_headers"):
        orders[o["user_id"]] = orders.get(o["user_id"], 0) + 1
    out = []
    for r in requests(root, {"DELETE /login/users/:id"}):
        uid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], uid, False, "malformed", 0))
        elif uid not in users:
            out.append((r["seq"], uid, False, "not_found", 0))
        elif uid in reviewers:
            out.append((r["seq"], uid, False, "blocked", 0))
        else:
            users.discard(uid); out.append((r["seq"], uid, True, None, orders.get(uid, 0)))
    return out


# ---------------------------------------------------------------- replays

def replay_cart(root):
    users = {a["id"] for a in table(root, "accounts")}
    cart_of = {}
    for c in sorted(table(root, "carts"), key=lambda c: c["id"]):
        cart_of.setdefault(c["user_id"], c["id"])
    products = {p["id"] for p in table(root, "products")}
    lines = {}
    by_id = {}
    for i in sorted(table(root, "cart_items"), key=lambda i: i["id"]):
        k = (i["cart_id"], i["product_id"])
        if k in lines or i["product_id"] is None:  # such a line can only be removed
            k = (*k, i["id"])
        lines[k] = {"id": i["id"], "qty": i["quantity"]}
        by_id[i["id"]] = k
    routes = {"POST /cart/items": "add", "PUT /cart/items": "set", "DELETE /cart/items": "remove"}
    out = []
    for r in requests(root, set(routes)):
        op = routes[r["route"]]
        o = r["obj"]
        if op == "remove":
            item = query_id(r["path"])
            key = by_id.get(item)
            cart, prod = key[:2] if key else (None, None)
            if r["malformed"]:
                out.append((r["seq"], op, cart, prod, False, "malformed", None)); continue
            if key is None or key not in lines or lines[key]["id"] != item:
                out.append((r["seq"], op, cart, prod, False, "not_found", None)); continue
            del lines[key]
            out.append((r["seq"], op, cart, prod, True, None, None)); continue
        uid, prod, q = as_int(o.get("user_id")), as_int(o.get("product_id")), as_int(o.get("quantity"))
        cart = cart_of.get(uid) if uid in users else None
        if r["malformed"]:
            out.append((r["seq"], op, cart, prod, False, "malformed", None)); continue
        if uid not in users:
            out.append((r["seq"], op, None, prod, False, "unknown_user", None)); continue
        if cart is None:
            out.append((r["seq"], op, None, prod, False, "no_cart", None)); continue
        key = (cart, prod)
        if op == "add":
            if key in lines and prod is not None:
                q0 = lines[key]["qty"]
                lines[key]["qty"] = None if q0 is None else q0 + 1
                out.append((r["seq"], op, cart, prod, True, None, lines[key]["qty"]))
            elif prod not in products:
                out.append((r["seq"], op, cart, prod, False, "unknown_product", None))
            else:
                lines[key] = {"id": ("new", r["seq"]), "qty": q if q else 1}
                out.append((r["seq"], op, cart, prod, True, None, lines[key]["qty"]))
        else:
            if key not in lines:
                out.append((r["seq"], op, cart, prod, False, "not_found", None))
            elif q == 0:
                del lines[key]; out.append((r["seq"], op, cart, prod, True, None, None))
            else:
                lines[key]["qty"] = q; out.append((r["seq"], op, cart, prod, True, None, q))
    return out


def _like_requests(root):
    for r in requests(root, {"POST /likes/:id"}):
        t = as_str(r["obj"].get("target_type"))
        ok = not r["malformed"] and r["actor_id"] is not None and t in ("blog", "comment")
        yield r, ok, (r["actor_id"], t, path_id(r["path"]))


def replay_likes(root):
    state = {}
    for r, ok, key in _like_requests(root):
        if ok:
            n, _ = state.get(key, (0, None))
            state[key] = (n + 1, r["seq"])
    return [(u, t, i, n, n % 2 == 1, s) for (u, t, i), (n, s) in state.items()]


def like_counters(root):
    events = [(r["seq"], "toggle", key) for r, ok, key in _like_requests(root) if ok]
    events += [(r["seq"], "bump", (None, "blog", path_id(r["path"])))
               for r in requests(root, {"PATCH /blogs/blogslike/:id"}) if not r["malformed"]]
    liked, counters = set(), {}
    for seq, kind, key in sorted(events):
        target = (key[1], key[2])
        likes, bumps = counters.get(target, (0, 0))
        if kind == "bump":
            counters[target] = (likes + 1, bumps + 1)
        elif key in liked:
            liked.discard(key); counters[target] = (max(likes - 1, 0), bumps)
        else:
            liked.add(key); counters[target] = (likes + 1, bumps)
    return [(t, i, l, b) for (t, i), (l, b) in counters.items()]


def flag_bursts(root, limit=10, window_s=60):
    by_key = {}
    for r in requests(root, None):
        email = r["obj"].get("email") if not r["malformed"] and r["body"] is not None else None
        key = email if isinstance(email, str) and email != "" else r["ip"]
        by_key.setdefault(key, []).append(r)
    out = []
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r["ts"], r["seq"]))
        start, n = None, 0
        for r in rows:
            if start is None or r["ts"] >= start + dt.timedelta(seconds=window_s):
                start, n = r["ts"], 0
            n += 1
            if n > limit:
                out.append((r["seq"], key, start, n))
    return out


def ingest_requests(root):
    out = []
    for r in requests(root, None):
        ok = not r["malformed"]
        out.append((r["seq"], r["ts"], r["route"], r["actor_id"], path_id(r["path"]), query_id(r["path"]),
                    ok, None if ok else "malformed"))
    return out


def update_products(root):
    prods = {p["id"]: dict(p) for p in table(root, "products")}
    cats = {c["id"] for c in table(root, "categories")}
    out = []
    for r in requests(root, {"PUT /product/products/:id"}):
        o = r["obj"]
        pid = path_id(r["path"])
        if r["malformed"]:
            out.append((r["seq"], pid, False, "malformed")); continue
        if pid not in prods:
            out.append((r["seq"], pid, False, "not_found")); continue
        name, cat = as_str(o.get("name")), as_int(o.get("category_id"))
        if name is not None and cat is not None and any(
                q != pid and p["name"] == name and p["category_id"] == cat for q, p in prods.items()):
            out.append((r["seq"], pid, False, "conflict")); continue
        if not isinstance(o.get("specifications"), dict):
            out.append((r["seq"], pid, False, "invalid_specifications")); continue
        price, disc = as_dec(o.get("price")), as_dec(o.get("discount_price"))
        if ((price is not None and price < 0) or (disc is not None and disc < 0)
                or (name is not None and len(name) > 255) or (cat is not None and cat not in cats)):
            out.append((r["seq"], pid, False, "invalid")); continue
        prods[pid].update(name=name, category_id=cat)
        out.append((r["seq"], pid, True, None))
    return out


def update_users(root):
    users = {a["id"]: dict(a) for a in table(root, "accounts")}
    out = []
    for r in requests(root, {"PUT /login/users/:id"}):
        o = r["obj"]
        uid = path_id(r["path"])
        email, phone, gender, name, role = (as_str(o.get(k)) for k in ("email", "phone", "gender", "name", "role"))
        if r["malformed"]:
            out.append((r["seq"], uid, False, "malformed")); continue
        if any(q != uid and ((email is not None and a["email"] == email) or (phone is not None and a["phone"] == phone))
               for q, a in users.items()):
            out.append((r["seq"], uid, False, "taken")); continue
        if uid not in users:
            out.append((r["seq"], uid, False, "not_found")); continue
        if (email is None or phone is None or gender not in ("Male", "Female", "Others")
                or (name is not None and len(name) > 100) or len(email) > 100 or len(phone) > 20
                or (role is not None and len(role) > 20)):
            out.append((r["seq"], uid, False, "invalid")); continue
        users[uid].update(email=email, phone=phone)
        out.append((r["seq"], uid, True, None))
    return out
