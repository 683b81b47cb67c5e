"""Account jobs: sign-ups, carts, addresses, default addresses, deletions of
addresses, and the one-time-code audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe import schemas
from shopframe.functions import body as jb
from shopframe.operators import acceptance, scan
from shopframe.operators.changes import ChangeSet, first_reason, new_ids, settle
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop

SIGNUP = "POST /login/signup"
ADD_USER = "POST /login/add_user"
ADDRESS_FIELDS = ("user_id", "full_name", "phone_no", "address_line", "city", "state", "country", "postal_code")


def register_users(shop: Shop) -> ChangeSet:
    """Sign-up and add-user requests: reject malformed bodies, emails or
    phones already taken (by an account or an earlier accepted request), then
    invalid fields; create each accepted account and its cart."""
    reqs = distinct_requests(shop.api_requests, [SIGNUP, ADD_USER])
    v = F.col("v")
    limits = schemas.LENGTH_LIMITS["accounts"]
    body_role = jb.get(v, "role", "string")
    reqs = reqs.select(
        "seq", "ts", "route", "malformed",
        jb.get(v, "name", "string").alias("name"),
        jb.get(v, "email", "string").alias("email"),
        jb.get(v, "phone", "string").alias("phone"),
        jb.get(v, "gender", "string").alias("gender"),
        F.when(F.col("route") == SIGNUP, F.lit("customer")).otherwise(F.coalesce(body_role, F.lit("customer")))
        .alias("role_in"))
    too_long = F.lit(False)
    for col, limit in (("name", "name"), ("email", "email"), ("phone", "phone"), ("role_in", "role")):
        too_long = too_long | F.coalesce(F.length(col) > limits[limit], F.lit(False))
    invalid = (F.col("email").isNull() | F.col("phone").isNull() | F.col("gender").isNull()
               | ~F.coalesce(F.col("gender").isin(*schemas.GENDERS), F.lit(False)) | too_long)
    reqs = reqs.withColumn("invalid", invalid)
    emails = shop.accounts.select(F.col("email").alias("_te")).where(F.col("_te").isNotNull()).distinct()
    phones = shop.accounts.select(F.col("phone").alias("_tp")).where(F.col("_tp").isNotNull()).distinct()
    reqs = (reqs.join(emails, reqs["email"] == emails["_te"], "left")
                .join(phones, reqs["phone"] == phones["_tp"], "left")
                .withColumn("taken_before", F.col("_te").isNotNull() | F.col("_tp").isNotNull())
                .drop("_te", "_tp"))
    reqs = settle(reqs)
    live = reqs.where(~F.col("malformed") & ~F.col("taken_before"))
    candidates = live.where(~F.col("invalid"))
    won = acceptance.accept_unique(candidates, ["email", "phone"]).withColumn("_won", F.lit(True))
    winners = candidates.join(won, "seq")
    acc_email = winners.select(F.col("email").alias("_ae"), F.col("seq").alias("_aes"))
    acc_phone = winners.select(F.col("phone").alias("_ap"), F.col("seq").alias("_aps"))
    out = (reqs.join(won, "seq", "left")
               .join(acc_email, reqs["email"] == acc_email["_ae"], "left")
               .join(acc_phone, reqs["phone"] == acc_phone["_ap"], "left"))
    taken_later = (F.col("_aes") < F.col("seq")) | (F.col("_aps") < F.col("seq"))
    reason = first_reason(
        (F.col("malformed"), "malformed"),
        (F.col("taken_before") | taken_later, "taken"),
        (F.col("invalid"), "invalid"),
        (F.col("_won").isNull(), "taken"))
    out = settle(out.withColumn("_reason", reason))
    reason = F.col("_reason")
    report = out.select("seq", reason.isNull().alias("accepted"), reason.alias("reason"), "email", "phone",
                        F.when(reason.isNull(), F.col("role_in")).alias("role"))
    accepted = out.where(reason.isNull())
    new_accounts = new_ids(accepted.select("seq", "ts", "name", "gender", "email", "phone", "role_in"),
                           shop.accounts, name="id")
    accounts = new_accounts.select(
        "id", "name", "gender", "email", "phone", F.col("role_in").alias("role"),
        F.lit(None).cast("string").alias("otp_code"), F.lit(None).cast("timestamp_ntz").alias("otp_expires_at"),
        F.col("ts").alias("created_at"))
    carts = new_ids(new_accounts.select("seq", F.col("id").alias("user_id"), F.col("ts").alias("created_at")),
                    shop.carts, name="id").select("id", "user_id", "created_at")
    return ChangeSet(report, added={"accounts": (shop.accounts, accounts), "carts": (shop.carts, carts)})


def create_carts(shop: Shop) -> ChangeSet:
    """One cart per existing user; the first acceptable request wins."""
    reqs = distinct_requests(shop.api_requests, ["POST /cart"]).select(
        "seq", "ts", "malformed", jb.get(F.col("v"), "user_id", "bigint").alias("user_id"))
    users = shop.accounts.select(F.col("id").alias("_uid")).distinct()
    owners = shop.carts.select(F.col("user_id").alias("_owner")).where(F.col("_owner").isNotNull()).distinct()
    reqs = (reqs.join(users, reqs["user_id"] == users["_uid"], "left")
                .join(owners, reqs["user_id"] == owners["_owner"], "left"))
    eligible = reqs.where(~F.col("malformed") & F.col("_uid").isNotNull() & F.col("_owner").isNull())
    winners = acceptance.first_per_key(eligible.select("seq", "user_id"), ["user_id"]).select(
        "seq", F.lit(True).alias("_won"))
    out = reqs.join(winners, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_uid").isNull(), "unknown_user"),
                          (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    reason = F.col("_reason")
    report = out.select("seq", "user_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    accepted = out.where(reason.isNull()).select("seq", "user_id", F.col("ts").alias("created_at"))
    carts = new_ids(accepted, shop.carts).select("id", "user_id", "created_at")
    return ChangeSet(report, added={"carts": (shop.carts, carts)})


def create_addresses(shop: Shop) -> ChangeSet:
    """New addresses: all eight fields required, exact duplicates skipped."""
    reqs = distinct_requests(shop.api_requests, ["POST /address"])
    v = F.col("v")
    missing = F.lit(False)
    for f in ADDRESS_FIELDS:
        missing = missing | jb.falsy(v, f)
    cols = [jb.get(v, "user_id", "bigint").alias("user_id")] + [
        jb.get(v, f, "string").alias(f) for f in ADDRESS_FIELDS[1:]]
    reqs = reqs.select("seq", "ts", "malformed", F.coalesce(missing, F.lit(True)).alias("missing"), *cols,
                       F.coalesce(jb.get(v, "is_default", "boolean"), F.lit(False)).alias("is_default"))
    key = list(ADDRESS_FIELDS)
    stored = shop.addresses.select(*key).dropna().distinct().withColumn("_stored", F.lit(True))
    users = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_known", F.lit(True))
    reqs = settle(reqs.join(stored, key, "left").join(users, "user_id", "left"))
    eligible = reqs.where(~F.col("malformed") & ~F.col("missing") & F.col("_stored").isNull()
                          & F.col("_known").isNotNull())
    winners = acceptance.first_per_key(eligible.select("seq", *key), key).select("seq", F.lit(True).alias("_won"))
    out = reqs.join(winners, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("missing"), "missing_field"),
                          (F.col("_stored").isNotNull(), "exists"),
                          (F.col("_known").isNull(), "unknown_user"),
                          (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    reason = F.col("_reason")
    report = out.select("seq", "user_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    accepted = out.where(reason.isNull()).select("seq", *key, "is_default")
    added = new_ids(accepted, shop.addresses).select("id", *key, "is_default")
    return ChangeSet(report, added={"addresses": (shop.addresses, added)})


def set_default_address(shop: Shop) -> ChangeSet:
    """Make-default requests: the address must belong to the user in the
    body; per user the last accepted request decides the single default."""
    reqs = distinct_requests(shop.api_requests, ["PUT /address/default/:id"]).select(
        "seq", "malformed", F.col("path_id").alias("address_id"),
        jb.get(F.col("v"), "user_id", "bigint").alias("user_id"))
    owned = shop.addresses.select(F.col("id").alias("address_id"), "user_id").withColumn("_owned", F.lit(True))
    reqs = reqs.join(owned, ["address_id", "user_id"], "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_owned").isNull(), "not_owner"))
    report = settle(reqs.select("seq", "address_id", "user_id", reason.isNull().alias("accepted"), reason.alias("reason")))
    chosen = (report.where(F.col("accepted")).groupBy("user_id")
              .agg(F.max_by("address_id", "seq").alias("_chosen")))
    addrs = shop.addresses.join(chosen, "user_id", "left")
    flag = F.when(F.col("_chosen").isNotNull(), F.col("id") == F.col("_chosen")).otherwise(F.col("is_default"))
    addresses = addrs.withColumn("is_default", flag).drop("_chosen").select(*shop.addresses.columns)
    return ChangeSet(report, {"addresses": addresses})


def delete_addresses(shop: Shop) -> ChangeSet:
    """Address deletions: promote the user's lowest remaining address when a
    default is removed, and clear the address of orders that used it."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /address/delete/:id"]).select(
        "seq", "malformed", F.col("path_id").alias("address_id"))
    exists = shop.addresses.select(F.col("id").alias("address_id")).distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(exists, "address_id", "left")
    eligible = reqs.where(~F.col("malformed") & F.col("_exists").isNotNull())
    winners = acceptance.first_per_key(eligible.select("seq", "address_id"), ["address_id"]).select(
        "seq", F.lit(True).alias("_won"))
    out = reqs.join(winners, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_won").isNull(), "not_found"))
    report = settle(out.select("seq", "address_id", reason.isNull().alias("accepted"), reason.alias("reason")))
    removed_ids = report.where(F.col("accepted")).select(F.col("address_id").alias("id")).distinct()
    addrs = shop.addresses
    removed = addrs.join(removed_ids, "id", "left_semi")
    kept = addrs.join(removed_ids, "id", "left_anti")
    lost_default = (removed.where(F.col("is_default") == F.lit(True)).where(F.col("user_id").isNotNull())
                    .select("user_id").distinct())
    promote = (kept.join(lost_default, "user_id", "left_semi").groupBy("user_id")
               .agg(F.min("id").alias("_promote")))
    kept = kept.join(promote, "user_id", "left")
    kept = kept.withColumn("is_default", F.when(F.col("id") == F.col("_promote"), F.lit(True))
                           .otherwise(F.col("is_default"))).drop("_promote").select(*addrs.columns)
    orders = shop.order_headers
    gone = removed_ids.select(F.col("id").alias("_gone"))
    orders = (orders.join(gone, orders["address_id"] == gone["_gone"], "left")
              .withColumn("address_id", F.when(F.col("_gone").isNull(), F.col("address_id")))
              .drop("_gone").select(*shop.order_headers.columns))
    return ChangeSet(report, {"addresses": kept, "order_headers": orders})


def audit_otp(shop: Shop, lifetime_minutes: int = 5) -> ChangeSet:
    """Label one-time-code issue and verify requests.

    Each account's codes form epochs: an epoch starts at an issue (or at the
    snapshot's stored code) and lasts until the next issue. Within an epoch
    the first verify that matches the code before it expires succeeds and
    clears the code; verifies after that find no code. The epoch of a verify
    is an as-of lookup (the latest issue before it), computed with a running
    max per account that stays parallel on a hot account.
    """
    reqs = distinct_requests(shop.api_requests, ["POST /login/request-otp", "POST /login/verify-otp"])
    v = F.col("v")
    reqs = reqs.select(
        "seq", "ts", "malformed",
        F.when(F.col("route") == "POST /login/request-otp", "issue").otherwise("verify").alias("op"),
        jb.get(v, "email", "string").alias("email"), jb.get(v, "otp", "string").alias("otp"))
    accounts = (shop.accounts.where(F.col("email").isNotNull()).groupBy("email")
                .agg(F.min("id").alias("account_id")))
    reqs = reqs.join(accounts, "email", "left")
    known = reqs.where(~F.col("malformed") & F.col("account_id").isNotNull())
    lifetime = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lifetime_minutes), F.lit(0))
    issued = F.when(F.col("op") == "issue", F.struct(F.col("seq"), F.col("otp").alias("code"),
                                                      (F.col("ts") + lifetime).alias("expires_at")))
    epochs = scan.running(known, ["account_id"], ["seq"], scan.hour_chunk("ts"),
                          [scan.Running("_epoch", "max", issued)])
    stored = shop.accounts.select(F.col("id").alias("account_id"),
                                  F.struct(F.lit(0).cast("bigint").alias("seq"), F.col("otp_code").alias("code"),
                                           F.col("otp_expires_at").alias("expires_at")).alias("_stored"))
    verifies = (epochs.where(F.col("op") == "verify").join(stored, "account_id", "left")
                .withColumn("_e", F.coalesce(F.col("_epoch"), F.col("_stored"))))
    live = F.col("_e.code").isNotNull() & (F.col("ts") <= F.col("_e.expires_at"))
    hit = live & (F.col("otp") == F.col("_e.code"))
    verifies = (verifies.withColumn("_hit", F.coalesce(hit, F.lit(False)))
                .withColumn("_live", F.coalesce(live, F.lit(False)))
                .withColumn("_eseq", F.coalesce(F.col("_e.seq"), F.lit(-1))))
    firsts = verifies.where("_hit").groupBy("account_id", "_eseq").agg(F.min("seq").alias("_success_seq"))
    verifies = verifies.join(firsts, ["account_id", "_eseq"], "left")
    vresult = (F.when(F.col("_success_seq").isNotNull() & (F.col("seq") > F.col("_success_seq")), "expired")
               .when(~F.col("_live"), "expired")
               .when(F.col("seq") == F.col("_success_seq"), "success")
               .otherwise("invalid"))
    labelled = verifies.select("seq", vresult.alias("_result"))
    out = reqs.join(labelled, "seq", "left")
    result = (F.when(F.col("malformed"), "malformed").when(F.col("account_id").isNull(), "unknown_user")
              .when(F.col("op") == "issue", "issued").otherwise(F.col("_result")))
    out = settle(out.select("seq", "op", "email", "account_id", result.alias("result")))
    # Final code per account: the last epoch's code unless a success cleared it.
    last_issue = (known.where(F.col("op") == "issue").groupBy("account_id")
                  .agg(F.max_by(F.struct("otp", (F.col("ts") + lifetime).alias("exp")), "seq").alias("_last"),
                       F.max("seq").alias("_last_issue_seq")))
    last_success = out.where(F.col("result") == "success").groupBy("account_id").agg(F.max("seq").alias("_last_success"))
    acc = shop.accounts.join(last_issue, F.col("id") == last_issue["account_id"], "left").drop("account_id")
    acc = acc.join(last_success, F.col("id") == last_success["account_id"], "left").drop("account_id")
    cleared = F.col("_last_success").isNotNull() & (F.col("_last_success") > F.coalesce(F.col("_last_issue_seq"), F.lit(-1)))
    accounts = acc.select(
        *[c for c in shop.accounts.columns if c not in ("otp_code", "otp_expires_at", "created_at")],
        F.when(cleared, None).when(F.col("_last").isNotNull(), F.col("_last.otp")).otherwise(F.col("otp_code")).alias("otp_code"),
        F.when(cleared, None).when(F.col("_last").isNotNull(), F.col("_last.exp")).otherwise(F.col("otp_expires_at")).alias("otp_expires_at"),
        "created_at").select(*shop.accounts.columns)
    return ChangeSet(out.drop("account_id"), {"accounts": accounts})


USER_FIELDS = ("name", "email", "phone", "gender", "role")


def update_users(shop: Shop) -> ChangeSet:
    """Account edits: every field is overwritten (NULLs included) unless the
    email or phone is held by another account at that moment, the account
    does not exist, or a column rule would be broken."""
    reqs = distinct_requests(shop.api_requests, ["PUT /login/users/:id"])
    v = F.col("v")
    reqs = reqs.select("seq", "ts", "malformed", F.col("path_id").alias("target_id"),
                       *[jb.get(v, f, "string").alias(f) for f in USER_FIELDS])
    limits = schemas.LENGTH_LIMITS["accounts"]
    too_long = F.lit(False)
    for c in ("name", "email", "phone", "role"):
        too_long = too_long | F.coalesce(F.length(c) > limits[c], F.lit(False))
    invalid = (F.col("email").isNull() | F.col("phone").isNull()
               | ~F.coalesce(F.col("gender").isin(*schemas.GENDERS), F.lit(False)) | too_long)
    exists = shop.accounts.select(F.col("id").alias("target_id")).distinct().withColumn("_found", F.lit(True))
    reqs = settle(reqs.withColumn("_invalid", invalid).join(exists, "target_id", "left"))
    live = reqs.where(~F.col("malformed"))
    eligible = live.where(F.col("_found").isNotNull() & ~F.col("_invalid"))
    clashes = acceptance.clashing_updates(shop.accounts, live, eligible, [["email"], ["phone"]])
    out = reqs.join(clashes.withColumn("_taken", F.lit(True)), "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_taken").isNotNull(), "taken"),
                          (F.col("_found").isNull(), "not_found"), (F.col("_invalid"), "invalid"))
    report = out.select("seq", F.col("target_id").alias("user_id"), reason.isNull().alias("accepted"),
                        reason.alias("reason"))
    last = (out.where(reason.isNull()).groupBy("target_id")
            .agg(F.max_by(F.struct(*USER_FIELDS), "seq").alias("_u")))
    acc = shop.accounts.join(last, shop.accounts["id"] == last["target_id"], "left")
    cols = [F.when(F.col("_u").isNotNull(), F.col("_u." + c)).otherwise(F.col(c)).alias(c) if c in USER_FIELDS
            else F.col(c) for c in shop.accounts.columns]
    return ChangeSet(report, {"accounts": acc.select(*cols)})


ADDRESS_EDIT_FIELDS = ADDRESS_FIELDS[1:]


def update_addresses(shop: Shop) -> ChangeSet:
    """Address edits: the user must exist and own the address; the seven
    address fields are overwritten (NULLs included) unless the result would
    repeat another address of all eight columns at that moment."""
    reqs = distinct_requests(shop.api_requests, ["PUT /address/edit/:id"])
    v = F.col("v")
    reqs = reqs.select("seq", "malformed", F.col("path_id").alias("target_id"),
                       jb.get(v, "user_id", "bigint").alias("user_id"),
                       *[jb.get(v, f, "string").alias(f) for f in ADDRESS_EDIT_FIELDS])
    users = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    owned = shop.addresses.select(F.col("id").alias("target_id"), "user_id").withColumn("_owned", F.lit(True))
    reqs = settle(reqs.join(users, "user_id", "left").join(owned, ["target_id", "user_id"], "left"))
    eligible = reqs.where(~F.col("malformed") & F.col("_user").isNotNull() & F.col("_owned").isNotNull())
    clashes = acceptance.clashing_updates(shop.addresses, eligible, eligible, [list(ADDRESS_FIELDS)])
    out = reqs.join(clashes.withColumn("_clash", F.lit(True)), "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_user").isNull(), "unknown_user"),
                          (F.col("_owned").isNull(), "not_found"), (F.col("_clash").isNotNull(), "exists"))
    report = out.select("seq", F.col("target_id").alias("address_id"), "user_id",
                        reason.isNull().alias("accepted"), reason.alias("reason"))
    last = (out.where(reason.isNull()).groupBy("target_id")
            .agg(F.max_by(F.struct(*ADDRESS_EDIT_FIELDS), "seq").alias("_u")))
    a = shop.addresses.join(last, shop.addresses["id"] == last["target_id"], "left")
    cols = [F.when(F.col("_u").isNotNull(), F.col("_u." + c)).otherwise(F.col(c)).alias(c)
            if c in ADDRESS_EDIT_FIELDS else F.col(c) for c in shop.addresses.columns]
    return ChangeSet(report, {"addresses": a.select(*cols)})
