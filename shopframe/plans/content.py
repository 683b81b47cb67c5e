"""Blog, comment, wishlist and job-listing jobs.

The reads and change jobs below work on the ``blogs``, ``blog_comments``,
``likes``, ``wishlists`` and ``job_listings`` tables of a snapshot and on the
matching routes of the request log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions import body as jb
from shopframe.functions import media, paths
from shopframe.operators import acceptance, ordering
from shopframe.operators.changes import ChangeSet, first_reason, new_ids, settle
from shopframe.plans.orders import lead_images
from shopframe.sources.requests import distinct_requests
from shopframe.sources.tables import Shop

BLOG_PATCH_FIELDS = {"blogTitle": "title", "url_reference": "url_reference", "blogDescription": "summary",
                     "blogContent": "content", "blogCategory": "category", "author": "author",
                     "estimated_read_time": "estimated_read_time", "likes": "likes"}


# ---------------------------------------------------------------- reads

def blog_feed(shop: Shop) -> DataFrame:
    """Posts with two positions, newest first (NULL times first, then id descending): ``position`` among all posts
    and ``category_position`` among those of the same category. Posts without a category form one group."""
    newest = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    placed = ordering.global_position(shop.blogs.select("id", "created_at", "category"), newest)
    placed = ordering.global_position(placed, [F.col("category").asc_nulls_first(), *newest], name="_place")
    first = placed.groupBy(F.col("category").alias("_category")).agg(F.min("_place").alias("_first"))
    placed = placed.join(first, F.col("category").eqNullSafe(F.col("_category"))).select(
        "position", (F.col("_place") - F.col("_first") + 1).alias("category_position"), "id")
    return placed.join(shop.blogs, "id").select("position", "category_position", *shop.blogs.columns)


def mark_liked(df: DataFrame, likes: DataFrame, viewer: int | None, target_type: str, id_col: str = "id") -> DataFrame:
    """Add ``is_liked``: whether the viewer has a like row on the target (never NULL)."""
    mine = (likes.where((F.col("user_id") == F.lit(viewer)) & (F.col("target_type") == target_type))
            .select(F.col("target_id").alias("_liked")).distinct())
    out = df.join(mine, df[id_col] == mine["_liked"], "left")
    return out.withColumn("is_liked", F.col("_liked").isNotNull()).drop("_liked")


def blog_detail(shop: Shop, viewer: int | None) -> DataFrame:
    """Every post with whether ``viewer`` liked it."""
    return mark_liked(shop.blogs, shop.likes, viewer, "blog")


def comment_thread(shop: Shop, viewer: int | None) -> DataFrame:
    """Comments of each blog by authors that exist, oldest first, with the
    author name, the viewer's like flag and the blog's comment total.
    Comments without a blog form one thread."""
    c = shop.blog_comments
    users = shop.accounts.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    out = c.join(users, "user_id")
    out = mark_liked(out, shop.likes, viewer, "comment")
    totals = c.groupBy(F.col("blog_id").alias("_blog")).agg(F.count(F.lit(1)).cast("bigint").alias("total_comments"))
    out = out.join(totals, F.col("blog_id").eqNullSafe(F.col("_blog")), "left")
    out = ordering.position_within(out, ["blog_id"], [F.col("posted_at").asc_nulls_last(), F.col("id").asc()])
    return out.select("id", "blog_id", "user_id", "user_name", "comment", "likes", "posted_at", "is_liked",
                      F.col("position").cast("int").alias("position"), "total_comments")


def blog_categories(shop: Shop) -> DataFrame:
    """Distinct blog categories, NULL included."""
    return shop.blogs.select("category").distinct()


def job_board(shop: Shop) -> DataFrame:
    """All job listings with their position by id."""
    return ordering.global_position(shop.job_listings, [F.col("id").asc()])


def wishlist_view(shop: Shop) -> DataFrame:
    """Wishlist entries with product, category and lead image; entries of
    missing or uncategorised products are dropped."""
    w = shop.wishlists.select(F.col("id").alias("wishlist_id"), "user_id", "product_id")
    p = shop.products.select(F.col("id").alias("product_id"), "name", "short_description", "price",
                             "discount_price", "stock", "specifications", "category_id")
    c = shop.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    out = w.join(p, "product_id").join(c, "category_id")
    imgs = lead_images(shop)
    out = out.join(imgs, out["product_id"] == imgs["_img_pid"], "left").drop("_img_pid")
    return out.select("wishlist_id", "user_id", "product_id", "name", "short_description", "price",
                      "discount_price", "stock", "specifications", "category_id", "category_name",
                      F.col("_lead_image").alias("image_url"))


# ---------------------------------------------------------------- change jobs

def _joint_key(*cols: str) -> Column:
    """One text value for a multi-column unique key; NULL when any part is
    NULL, since such a key never clashes."""
    parts = [F.col(c) for c in cols]
    anynull = F.lit(False)
    for p in parts:
        anynull = anynull | p.isNull()
    return F.when(~anynull, F.to_json(F.array(*[p.cast("string") for p in parts])))


def create_blog_posts(shop: Shop) -> ChangeSet:
    """New posts: title and content are required, and neither the URL
    reference nor (title, category, author) may repeat an existing or
    earlier accepted post."""
    reqs = distinct_requests(shop.api_requests, ["POST /blogs"])
    v = F.col("v")
    reqs = reqs.select("seq", "ts", "malformed",
                       jb.get(v, "blogTitle", "string").alias("title"),
                       jb.get(v, "url_reference", "string").alias("url_reference"),
                       jb.get(v, "blogDescription", "string").alias("summary"),
                       F.when(jb.has(v, "blogContent"), F.to_json(jb.raw(v, "blogContent"))).alias("content"),
                       jb.get(v, "blogCategory", "string").alias("category"),
                       jb.get(v, "author", "string").alias("author"),
                       jb.get(v, "estimated_read_time", "string").alias("estimated_read_time"))
    reqs = reqs.withColumn("_tca", _joint_key("title", "category", "author"))
    invalid = (F.col("title").isNull() | F.col("content").isNull()
               | F.coalesce(F.length("title") > 255, F.lit(False)) | F.coalesce(F.length("url_reference") > 255, F.lit(False)))
    urls = shop.blogs.select(F.col("url_reference").alias("_u")).where(F.col("_u").isNotNull()).distinct()
    tcas = shop.blogs.select(_joint_key("title", "category", "author").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    reqs = (reqs.join(urls, F.col("url_reference") == F.col("_u"), "left")
            .join(tcas, F.col("_tca") == F.col("_t"), "left")
            .withColumn("_held", F.col("_u").isNotNull() | F.col("_t").isNotNull()).drop("_u", "_t"))
    cands = reqs.where(~F.col("malformed") & ~invalid & ~F.col("_held"))
    won = acceptance.accept_unique(cands, ["url_reference", "_tca"]).withColumn("_won", F.lit(True))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (invalid, "invalid"),
                          (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "title", "url_reference", ok.alias("accepted"), F.col("_reason").alias("reason"))
    added = new_ids(out.where(ok), shop.blogs).select(
        "id", "title", "url_reference", "summary", "content", "category", "author",
        F.lit(None).cast("string").alias("image_url"), F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        "estimated_read_time", F.lit(0).alias("likes"))
    return ChangeSet(report, added={"blogs": (shop.blogs, added)})


def patch_blogs(shop: Shop) -> ChangeSet:
    """Blog patches: a NULL or missing field keeps its value, and an accepted
    patch touches updated_at. Clashes on the URL reference or on (title,
    category, author) with another post at that moment are rejected."""
    reqs = distinct_requests(shop.api_requests, ["PATCH /blogs/blogs/:id"])
    v = F.col("v")
    fields = []
    for src, dst in BLOG_PATCH_FIELDS.items():
        if dst == "content":
            fields.append(F.when(~jb.is_null(v, src), F.to_json(jb.raw(v, src))).alias(dst))
        elif dst == "likes":
            fields.append(jb.get(v, src, "int").alias(dst))
        else:
            fields.append(jb.get(v, src, "string").alias(dst))
    reqs = reqs.select("seq", "ts", "malformed", F.col("path_id").alias("target_id"), *fields)
    blogs = shop.blogs
    exists = blogs.select(F.col("id").alias("target_id")).distinct().withColumn("_found", F.lit(True))
    reqs = settle(reqs.join(exists, "target_id", "left"))
    live = reqs.where(~F.col("malformed") & F.col("_found").isNotNull())
    clashes = acceptance.clashing_updates(blogs, live, live, [["url_reference"], ["title", "category", "author"]], keeps_nulls=True)
    out = reqs.join(clashes.withColumn("_clash", F.lit(True)), "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_found").isNull(), "not_found"),
                          (F.col("_clash").isNotNull(), "exists"))
    report = out.select("seq", F.col("target_id").alias("blog_id"), reason.isNull().alias("accepted"),
                        reason.alias("reason"))
    acc = out.where(reason.isNull())
    cols = list(BLOG_PATCH_FIELDS.values())
    latest = acc.groupBy("target_id").agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias("_n_" + c)
                                            for c in cols], F.max("ts").alias("_touched"))
    b = blogs.join(latest, blogs["id"] == latest["target_id"], "left")
    sel = []
    for c in blogs.columns:
        if c in cols:
            sel.append(F.coalesce(F.col("_n_" + c), F.col(c)).alias(c))
        elif c == "updated_at":
            sel.append(F.coalesce(F.col("_touched"), F.col(c)).alias(c))
        else:
            sel.append(F.col(c))
    return ChangeSet(report, {"blogs": b.select(*sel)})


def create_comments(shop: Shop) -> ChangeSet:
    """New comments: the blog and the user must exist, the text is required,
    and a user comments once per blog (first request wins)."""
    reqs = distinct_requests(shop.api_requests, ["POST /comment/:id"])
    v = F.col("v")
    reqs = reqs.select("seq", "ts", "malformed", F.col("path_id").alias("blog_id"),
                       jb.get(v, "user_id", "bigint").alias("user_id"), jb.get(v, "comment", "string").alias("comment"))
    blogs = shop.blogs.select(F.col("id").alias("blog_id")).distinct().withColumn("_blog", F.lit(True))
    users = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    held = shop.blog_comments.select("blog_id", "user_id").distinct().withColumn("_held", F.lit(True))
    reqs = reqs.join(blogs, "blog_id", "left").join(users, "user_id", "left").join(held, ["blog_id", "user_id"], "left")
    invalid = F.col("comment").isNull() | F.col("user_id").isNull()
    unknown = F.col("_blog").isNull() | F.col("_user").isNull()
    eligible = reqs.where(~F.col("malformed") & ~invalid & ~unknown & F.col("_held").isNull())
    won = acceptance.first_per_key(eligible.select("seq", "blog_id", "user_id"), ["blog_id", "user_id"]) \
        .select("seq", F.lit(True).alias("_won"))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (invalid, "invalid"), (unknown, "unknown_ref"),
                          (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "blog_id", "user_id", ok.alias("accepted"), F.col("_reason").alias("reason"))
    added = new_ids(out.where(ok), shop.blog_comments).select("id", "blog_id", "user_id", "comment",
                                                              F.lit(0).alias("likes"), F.col("ts").alias("posted_at"))
    return ChangeSet(report, added={"blog_comments": (shop.blog_comments, added)})


def moderate_comments(shop: Shop, delete_needs_admin_and_owner: bool = True) -> ChangeSet:
    """Comment edits and deletes by the caller (``actor_id``/``actor_role``).

    An edit needs a text and the comment's owner and resets posted_at; a delete needs
    the owner and the Admin role (with ``delete_needs_admin_and_owner=False``,
    the owner or an Admin). A comment is gone for every request after the
    first accepted delete; the last accepted edit before it sets the text.
    """
    reqs = distinct_requests(shop.api_requests, ["PATCH /comment/:id", "DELETE /comment/:id"])
    reqs = reqs.select("seq", "ts", "malformed", F.when(F.col("route").startswith("DELETE"), "delete")
                       .otherwise("edit").alias("op"), F.col("path_id").alias("comment_id"), "actor_id", "actor_role",
                       jb.get(F.col("v"), "comment", "string").alias("comment"))
    owners = shop.blog_comments.select(F.col("id").alias("comment_id"), F.col("user_id").alias("_owner")) \
        .dropDuplicates(["comment_id"])
    reqs = reqs.join(owners, "comment_id", "left")
    is_owner = F.coalesce(F.col("actor_id") == F.col("_owner"), F.lit(False))
    is_admin = F.coalesce(F.col("actor_role") == "Admin", F.lit(False))
    may_delete = (is_owner & is_admin) if delete_needs_admin_and_owner else (is_owner | is_admin)
    allowed = F.when(F.col("op") == "edit", is_owner).otherwise(may_delete)
    reqs = reqs.withColumn("_allowed", allowed)
    deletes = reqs.where(~F.col("malformed") & F.col("_owner").isNotNull() & (F.col("op") == "delete") & F.col("_allowed"))
    gone_at = deletes.groupBy("comment_id").agg(F.min("seq").alias("_gone_at"))
    out = reqs.join(gone_at, "comment_id", "left")
    missing = F.col("_owner").isNull() | (F.col("seq") > F.coalesce(F.col("_gone_at"), F.lit(1 << 62)))
    reason = first_reason((F.col("malformed"), "malformed"), (missing, "not_found"), (~F.col("_allowed"), "forbidden"),
                          ((F.col("op") == "edit") & F.col("comment").isNull(), "invalid"))
    out = settle(out.withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "op", "comment_id", ok.alias("accepted"), F.col("_reason").alias("reason"))
    edits = (out.where(ok & (F.col("op") == "edit")).groupBy("comment_id")
             .agg(F.max_by(F.struct("comment", "ts"), "seq").alias("_e")))
    removed = out.where(ok & (F.col("op") == "delete")).select(F.col("comment_id").alias("id")).distinct()
    c = shop.blog_comments.join(removed, "id", "left_anti")
    c = c.join(edits, c["id"] == edits["comment_id"], "left")
    comments = c.select(*[F.coalesce(F.col("_e.comment"), F.col("comment")).alias("comment") if x == "comment"
                          else F.coalesce(F.col("_e.ts"), F.col("posted_at")).alias("posted_at") if x == "posted_at"
                          else F.col(x) for x in shop.blog_comments.columns])
    return ChangeSet(report, {"blog_comments": comments})


def delete_blogs_cascade(shop: Shop) -> ChangeSet:
    """Blog deletions: comments go with the post (likes stay, as they carry no reference). Each accepted one lists
    the folder of the post's image, which goes with all its files."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /blogs/:id"]).select("seq", F.col("path_id").alias("blog_id"))
    folder = F.nullif(F.regexp_extract("image_url", r"(?s)^(.*)/", 1), F.lit(""))
    posts = shop.blogs.select(F.col("id").alias("blog_id"), folder.alias("_folder"))
    won = acceptance.first_per_key(reqs.join(posts, "blog_id", "left_semi"), ["blog_id"]).select("seq", "blog_id")
    comments = shop.blog_comments.join(won, "blog_id", "left_semi").groupBy("blog_id").agg(F.count("*").alias("_comments"))
    won = won.join(posts, "blog_id").join(comments, "blog_id", "left").drop("blog_id")
    report = settle(reqs.join(won.withColumn("_won", F.lit(True)), "seq", "left").select(
        "seq", "blog_id", F.col("_won").isNotNull().alias("accepted"),
        F.when(F.col("_won").isNull(), "not_found").alias("reason"),
        F.coalesce("_comments", F.lit(0)).cast("bigint").alias("comments_removed"), F.col("_folder").alias("folder")))
    gone = report.where("accepted")
    return ChangeSet(report, {"blogs": shop.blogs.join(gone.select(F.col("blog_id").alias("id")), "id", "left_anti"),
                              "blog_comments": shop.blog_comments.join(gone, "blog_id", "left_anti")},
                     {"stale_folders": gone.where("folder is not null").select("blog_id", "folder")})


def blog_media_upload(shop: Shop) -> ChangeSet:
    """Blog image uploads: one image file replaces the post's image under
    '/uploads/<category folder>/<id>/' and touches updated_at; a post
    without a category is rejected; replaced files are listed."""
    reqs = distinct_requests(shop.api_requests, ["PUT /blogs/image/:blog_id"])
    f = F.try_variant_get(F.col("v"), "$.files[0]", "variant")
    reqs = reqs.select("seq", "ts", "malformed", F.col("path_id").alias("blog_id"),
                       F.try_variant_get(f, "$.originalname", "string").alias("originalname"),
                       F.try_variant_get(f, "$.mimetype", "string").alias("mimetype"),
                       F.try_variant_get(F.col("v"), "$.files[1]", "variant").isNotNull().alias("_more"))
    blogs = shop.blogs.select(F.col("id").alias("blog_id"), F.col("category").alias("_cat"),
                              F.col("image_url").alias("_old")).dropDuplicates(["blog_id"]).withColumn("_found", F.lit(True))
    out = reqs.join(blogs, "blog_id", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_more"), "too_many_files"),
                          (F.col("originalname").isNull(), "no_file"),
                          (~media.is_image("originalname", "mimetype"), "not_image"),
                          (F.col("_found").isNull(), "not_found"), (F.col("_cat").isNull(), "no_category"))
    url = F.concat(F.lit("/uploads/"), media.folder_name("_cat"), F.lit("/"), F.col("blog_id").cast("string"),
                   F.lit("/"), F.col("seq").cast("string"), media.extension("originalname"))
    out = settle(out.withColumn("_reason", reason).withColumn("_url", F.when(reason.isNull(), url)))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "blog_id", ok.alias("accepted"), F.col("_reason").alias("reason"),
                        F.col("_url").alias("image_url"))
    last = out.where(ok).groupBy("blog_id").agg(F.max_by(F.struct("_url", "ts"), "seq").alias("_l"))
    b = shop.blogs.join(last, shop.blogs["id"] == last["blog_id"], "left")
    blogs_out = b.select(*[F.coalesce(F.col("_l._url"), F.col("image_url")).alias("image_url") if c == "image_url"
                           else F.coalesce(F.col("_l.ts"), F.col("updated_at")).alias("updated_at") if c == "updated_at"
                           else F.col(c) for c in shop.blogs.columns])
    # An upload replaces the one before it, the first one the stored image.
    before = F.lag("_url").over(Window.partitionBy("blog_id").orderBy("seq"))
    stale = out.where(ok).select("blog_id", F.coalesce(before, F.nullif("_old", F.lit(""))).alias("image_url"))
    stale = stale.where("image_url is not null").withColumn("file_path", media.file_path("image_url"))
    return ChangeSet(report, {"blogs": blogs_out}, {"stale_files": stale})


def create_wishlist_entries(shop: Shop) -> ChangeSet:
    """New wishlist entries: the user and product must exist and the pair
    must not be listed already (first request wins)."""
    reqs = distinct_requests(shop.api_requests, ["POST /wishlist"])
    v = F.col("v")
    reqs = reqs.select("seq", "malformed", jb.get(v, "user_id", "bigint").alias("user_id"),
                       jb.get(v, "product_id", "bigint").alias("product_id"))
    users = shop.accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_user", F.lit(True))
    prods = shop.products.select(F.col("id").alias("product_id")).distinct().withColumn("_prod", F.lit(True))
    held = shop.wishlists.select("user_id", "product_id").distinct().withColumn("_held", F.lit(True))
    reqs = reqs.join(users, "user_id", "left").join(prods, "product_id", "left").join(held, ["user_id", "product_id"], "left")
    eligible = reqs.where(~F.col("malformed") & F.col("_user").isNotNull() & F.col("_prod").isNotNull()
                          & F.col("_held").isNull())
    won = acceptance.first_per_key(eligible.select("seq", "user_id", "product_id"), ["user_id", "product_id"]) \
        .select("seq", F.lit(True).alias("_won"))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_user").isNull(), "unknown_user"),
                          (F.col("_prod").isNull(), "unknown_product"), (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "user_id", "product_id", ok.alias("accepted"), F.col("_reason").alias("reason"))
    added = new_ids(out.where(ok), shop.wishlists).select("id", "user_id", "product_id")
    return ChangeSet(report, added={"wishlists": (shop.wishlists, added)})


def delete_wishlist_entries(shop: Shop) -> ChangeSet:
    """Wishlist deletions by entry id (``?id=N``); unknown or already deleted
    ids are rejected."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /wishlist"]).select(
        "seq", "malformed", paths.query_id("path").alias("entry_id"))
    exists = shop.wishlists.select(F.col("id").alias("entry_id")).distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(exists, "entry_id", "left")
    won = acceptance.first_per_key(reqs.where(~F.col("malformed") & F.col("_exists").isNotNull())
                                   .select("seq", "entry_id"), ["entry_id"]).select("seq", F.lit(True).alias("_won"))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_won").isNull(), "not_found"))
    report = out.select("seq", "entry_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    gone = report.where("accepted").select(F.col("entry_id").alias("id"))
    return ChangeSet(report, {"wishlists": shop.wishlists.join(gone, "id", "left_anti")})


JOB_FIELDS = ("title", "location", "job_type", "skills", "experience")


def create_job_listings(shop: Shop) -> ChangeSet:
    """New job listings: title and location are required, and the five
    fields together may not repeat a listing (NULL never clashes)."""
    reqs = distinct_requests(shop.api_requests, ["POST /listing"])
    v = F.col("v")
    reqs = reqs.select("seq", "malformed", *[jb.get(v, f, "string").alias(f) for f in JOB_FIELDS])
    reqs = reqs.withColumn("_key", _joint_key(*JOB_FIELDS))
    limits = {"title": 255, "location": 255, "job_type": 50, "experience": 50}
    invalid = F.col("title").isNull() | F.col("location").isNull()
    for c, n in limits.items():
        invalid = invalid | F.coalesce(F.length(c) > n, F.lit(False))
    held = shop.job_listings.select(_joint_key(*JOB_FIELDS).alias("_key")).where(F.col("_key").isNotNull()) \
        .distinct().withColumn("_held", F.lit(True))
    reqs = reqs.join(held, "_key", "left")
    eligible = reqs.where(~F.col("malformed") & ~invalid & F.col("_held").isNull())
    won = acceptance.first_per_key(eligible.select("seq", "_key"), ["_key"]).select("seq", F.lit(True).alias("_won"))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (invalid, "invalid"), (F.col("_won").isNull(), "exists"))
    out = settle(out.withColumn("_reason", reason))
    ok = F.col("_reason").isNull()
    report = out.select("seq", "title", ok.alias("accepted"), F.col("_reason").alias("reason"))
    added = new_ids(out.where(ok), shop.job_listings).select("id", *JOB_FIELDS)
    return ChangeSet(report, added={"job_listings": (shop.job_listings, added)})


def delete_job_listings(shop: Shop) -> ChangeSet:
    """Job listing deletions by id; unknown or already deleted ids are rejected."""
    reqs = distinct_requests(shop.api_requests, ["DELETE /listing/:id"]).select(
        "seq", "malformed", F.col("path_id").alias("listing_id"))
    exists = shop.job_listings.select(F.col("id").alias("listing_id")).distinct().withColumn("_exists", F.lit(True))
    reqs = reqs.join(exists, "listing_id", "left")
    won = acceptance.first_per_key(reqs.where(~F.col("malformed") & F.col("_exists").isNotNull())
                                   .select("seq", "listing_id"), ["listing_id"]).select("seq", F.lit(True).alias("_won"))
    out = reqs.join(won, "seq", "left")
    reason = first_reason((F.col("malformed"), "malformed"), (F.col("_won").isNull(), "not_found"))
    report = out.select("seq", "listing_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    gone = report.where("accepted").select(F.col("listing_id").alias("id"))
    return ChangeSet(report, {"job_listings": shop.job_listings.join(gone, "id", "left_anti")})


BLOG_FEED_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS position,
       row_number() OVER (PARTITION BY category ORDER BY created_at DESC NULLS FIRST, id DESC) AS category_position, *
FROM blogs
"""
