"""Blog, comment, wishlist and job-listing jobs on small snapshots built here
(posts, comments and people are made up for the test)."""

import datetime as dt

import pytest

from shopframe.operators import acceptance
from shopframe.plans import content
from tests.builders import T0, make_shop, request


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def _report(changes, *cols):
    return [tuple(r[c] for c in cols) for r in changes.report.orderBy("seq").collect()]


BLOGS = [{"id": 1, "title": "a", "url_reference": "a", "content": "{}", "category": "tech", "author": "x",
          "created_at": T0, "updated_at": T0, "likes": 0, "image_url": "/uploads/tech/1/old.png"},
         {"id": 2, "title": "b", "url_reference": "b", "content": "{}", "category": None, "author": "x",
          "created_at": None, "updated_at": T0, "likes": 3},
         {"id": 3, "title": "c", "url_reference": "c", "content": "{}", "category": "tech", "author": "y",
          "created_at": T0 + dt.timedelta(days=1), "updated_at": T0, "likes": 0}]
USERS = [{"id": 7, "name": "Ann", "email": "e", "phone": "p", "gender": "Female"},
         {"id": 8, "name": "Bo", "email": "f", "phone": "q", "gender": "Male"}]


def test_blog_reads(spark, folder):
    shop = make_shop(spark, folder, blogs=BLOGS, accounts=USERS,
                     likes=[{"id": 1, "user_id": 7, "target_type": "blog", "target_id": 3},
                            {"id": 2, "user_id": 7, "target_type": "comment", "target_id": 11}],
                     blog_comments=[{"id": 11, "blog_id": 1, "user_id": 7, "comment": "hi", "likes": 0, "posted_at": T0},
                                    {"id": 12, "blog_id": 1, "user_id": 8, "comment": "yo", "likes": 0,
                                     "posted_at": T0 - dt.timedelta(hours=1)},
                                    {"id": 13, "blog_id": 1, "user_id": 99, "comment": "ghost", "likes": 0, "posted_at": T0},
                                    {"id": 14, "user_id": 8, "comment": "lost", "likes": 0, "posted_at": T0}])
    feed = content.blog_feed(shop).orderBy("position").collect()
    assert [(r["id"], r["category_position"]) for r in feed] == [(2, 1), (3, 1), (1, 2)]
    assert sorted((r["id"], r["is_liked"]) for r in content.blog_detail(shop, 7).collect()) == [(1, False), (2, False), (3, True)]
    thread = content.comment_thread(shop, 7).orderBy("blog_id", "position").collect()
    assert [(r["id"], r["user_name"], r["is_liked"], r["total_comments"]) for r in thread] == [
        (14, "Bo", False, 1), (12, "Bo", False, 3), (11, "Ann", True, 3)]
    assert sorted(r["category"] or "" for r in content.blog_categories(shop).collect()) == ["", "tech"]


def test_wishlist_and_jobs(spark, folder):
    shop = make_shop(spark, folder, products=[{"id": 1, "name": "p", "category_id": 5}, {"id": 2, "name": "q"}],
                     categories=[{"id": 5, "name": "c"}], product_images=[{"id": 9, "product_id": 1, "image_url": "u"}],
                     wishlists=[{"id": 1, "user_id": 7, "product_id": 1}, {"id": 2, "user_id": 7, "product_id": 2}],
                     job_listings=[{"id": 2, "title": "b", "location": "x"}, {"id": 1, "title": "a", "location": "y"}])
    view = content.wishlist_view(shop).collect()
    assert [(r["wishlist_id"], r["category_name"], r["image_url"]) for r in view] == [(1, "c", "u")]
    assert [r["id"] for r in content.job_board(shop).orderBy("position").collect()] == [1, 2]


def test_blog_posts_and_patches(spark, folder):
    post = {"blogTitle": "n", "url_reference": "n", "blogContent": {"k": 1}, "blogCategory": "tech", "author": "z"}
    reqs = [request("POST /blogs", "/blogs", post, 0),
            request("POST /blogs", "/blogs", {**post, "url_reference": "m"}, 1),            # same title/cat/author
            request("POST /blogs", "/blogs", {**post, "url_reference": "a", "blogTitle": "o"}, 2),  # url taken
            request("POST /blogs", "/blogs", {**post, "url_reference": "p", "blogCategory": None}, 3),
            request("POST /blogs", "/blogs", {**post, "url_reference": "q", "blogCategory": None}, 4),
            request("POST /blogs", "/blogs", {"blogTitle": "t", "url_reference": "r"}, 5)]
    shop = make_shop(spark, folder, blogs=BLOGS, api_requests=reqs)
    changes = content.create_blog_posts(shop)
    assert _report(changes, "reason") == [(None,), ("exists",), ("exists",), (None,), (None,), ("invalid",)]
    reqs = [request("PATCH /blogs/blogs/:id", "/blogs/blogs/1", {"blogTitle": "new", "author": None}, 5),
            request("PATCH /blogs/blogs/:id", "/blogs/blogs/2", {"url_reference": "c"}, 1),
            request("PATCH /blogs/blogs/:id", "/blogs/blogs/5", {"blogTitle": "q"}, 2)]
    shop = make_shop(spark, folder, blogs=BLOGS, api_requests=reqs)
    changes = content.patch_blogs(shop)
    assert _report(changes, "reason") == [(None,), ("exists",), ("not_found",)]
    row = [r for r in changes.tables["blogs"].collect() if r["id"] == 1][0]
    assert (row["title"], row["author"]) == ("new", "x") and row["updated_at"] > T0


def test_comments(spark, folder):
    reqs = [request("POST /comment/:id", "/comment/1", {"user_id": 7, "comment": "c1"}, 0),
            request("POST /comment/:id", "/comment/1", {"user_id": 7, "comment": "c2"}, 1),
            request("POST /comment/:id", "/comment/9", {"user_id": 7, "comment": "c3"}, 2),
            request("POST /comment/:id", "/comment/2", {"user_id": 8}, 3)]
    shop = make_shop(spark, folder, blogs=BLOGS, accounts=USERS, api_requests=reqs)
    assert _report(content.create_comments(shop), "reason") == [(None,), ("exists",), ("unknown_ref",), ("invalid",)]
    comments = [{"id": 11, "blog_id": 1, "user_id": 7, "comment": "hi", "likes": 0, "posted_at": T0}]
    reqs = [request("PATCH /comment/:id", "/comment/11", {"comment": "edited"}, 10, actor_id=8),
            request("PATCH /comment/:id", "/comment/11", {"comment": "edited"}, 11, actor_id=7),
            request("DELETE /comment/:id", "/comment/11", None, 12, actor_id=7),
            request("DELETE /comment/:id", "/comment/11", None, 13, actor_id=7, seq=None) | {"actor_role": "Admin"},
            request("PATCH /comment/:id", "/comment/11", {"comment": "late"}, 14, actor_id=7)]
    shop = make_shop(spark, folder, blogs=BLOGS, accounts=USERS, blog_comments=comments, api_requests=reqs)
    changes = content.moderate_comments(shop)
    assert _report(changes, "reason") == [("forbidden",), (None,), ("forbidden",), (None,), ("not_found",)]
    assert changes.tables["blog_comments"].count() == 0


def test_blog_delete_and_image(spark, folder):
    comments = [{"id": 11, "blog_id": 1, "user_id": 7, "comment": "hi", "likes": 0, "posted_at": T0}]
    png = {"files": [{"originalname": "x.png", "mimetype": "image/png"}]}
    reqs = [request("PUT /blogs/image/:blog_id", "/blogs/image/1", png, 0),
            request("PUT /blogs/image/:blog_id", "/blogs/image/2", png, 1),
            request("DELETE /blogs/:id", "/blogs/1", None, 2), request("DELETE /blogs/:id", "/blogs/1", None, 3)]
    shop = make_shop(spark, folder, blogs=BLOGS, blog_comments=comments, api_requests=reqs)
    img = content.blog_media_upload(shop)
    got = _report(img, "reason", "image_url")
    assert got[0][1].startswith("/uploads/tech/1/") and got[1] == ("no_category", None)
    gone = content.delete_blogs_cascade(shop)
    assert _report(gone, "reason") == [(None,), ("not_found",)]
    assert gone.tables["blog_comments"].count() == 0
    assert _report(gone, "comments_removed", "folder") == [(1, "/uploads/tech/1"), (0, None)]


def test_wishlist_and_listing_changes(spark, folder):
    reqs = [request("POST /wishlist", "/wishlist", {"user_id": 7, "product_id": 1}, 0),
            request("POST /wishlist", "/wishlist", {"user_id": 7, "product_id": 1}, 1),
            request("POST /wishlist", "/wishlist", {"user_id": 7, "product_id": 5}, 2),
            request("DELETE /wishlist", "/wishlist?id=1", None, 3),
            request("DELETE /wishlist", "/wishlist?id=1", None, 4),
            request("POST /listing", "/listing", {"title": "dev", "location": "x"}, 5),
            request("POST /listing", "/listing", {"title": "dev", "location": "x"}, 6),
            request("POST /listing", "/listing", {"title": "dev", "location": "x", "job_type": "ft", "skills": "s",
                                                  "experience": "1"}, 7),
            request("POST /listing", "/listing", {"title": "dev", "location": "x", "job_type": "ft", "skills": "s",
                                                  "experience": "1"}, 8),
            request("DELETE /listing/:id", "/listing/3", None, 9)]
    shop = make_shop(spark, folder, accounts=USERS, products=[{"id": 1}], wishlists=[{"id": 1, "user_id": 8, "product_id": 1}],
                     job_listings=[{"id": 3, "title": "t", "location": "l"}], api_requests=reqs)
    assert _report(content.create_wishlist_entries(shop), "reason") == [(None,), ("exists",), ("unknown_product",)]
    assert _report(content.delete_wishlist_entries(shop), "reason") == [(None,), ("not_found",)]
    assert _report(content.create_job_listings(shop), "reason") == [(None,), (None,), (None,), ("exists",)]
    assert _report(content.delete_job_listings(shop), "reason") == [(None,)]


def test_edits_need_a_text(spark, tmp_path):
    shop = make_shop(spark, str(tmp_path), blog_comments=[{"id": 4, "blog_id": 1, "user_id": 2, "comment": "old"}], api_requests=[
        request("PATCH /comment/:id", "/comment/4", body, actor_id=2) for body in ({"comment": None}, {}, {"comment": ""})])
    changes = content.moderate_comments(shop)
    assert [r["reason"] for r in changes.report.orderBy("seq").collect()] == ["invalid", "invalid", None]


def test_replaced_images_are_listed(spark, tmp_path):
    files = {"files": [{"originalname": "a.png", "mimetype": "image/png"}]}
    shop = make_shop(spark, str(tmp_path), blogs=[{"id": 1, "category": "News", "image_url": "/uploads/old.png"}, {"id": 2, "category": "News"}],
                     api_requests=[request("PUT /blogs/image/:blog_id", f"/blogs/image/{i}", files, seq=s) for s, i in ((5, 1), (6, 1), (7, 2))])
    changes = content.blog_media_upload(shop)
    first = changes.report.where("seq = 5").first()["image_url"]
    assert sorted((r["blog_id"], r["image_url"]) for r in changes.extra["stale_files"].collect()) == sorted([(1, "/uploads/old.png"), (1, first)])


def test_patches_meet_what_earlier_patches_left(spark, tmp_path):
    """A patch that keeps a field keeps what the post has by then; a patch that makes two posts equal is refused."""
    posts = [{"id": 1, "title": "a", "category": "c", "author": "x"}, {"id": 2, "title": "b", "category": "c", "author": "y"}]
    patch = lambda i, **body: request("PATCH /blogs/blogs/:id", f"/blogs/blogs/{i}", body)
    shop = make_shop(spark, str(tmp_path), blogs=posts, api_requests=[
        patch(2, author="x"), patch(2, blogTitle="a"), patch(1, blogTitle="z"), patch(2, blogTitle="a"), patch(1, blogTitle="a"), patch(1, author=None)])
    changes = content.patch_blogs(shop)
    assert [r["reason"] for r in changes.report.orderBy("seq").collect()] == [None, "exists", None, None, "exists", None]
    assert sorted((r["id"], r["title"], r["author"]) for r in changes.tables["blogs"].collect()) == [(1, "z", "x"), (2, "a", "x")]


def test_many_edits_that_keep_a_name(spark):
    """Thousands of edits of one row meet thousands of edits of another without being paired."""
    rows = spark.range(20_000).selectExpr("id + 1 as seq", "1 + id % 2 as target_id", "concat('n', id % 2) as name")
    snapshot = spark.createDataFrame([(1, "n0"), (2, "n1"), (3, "n2")], "id bigint, name string")
    wanted = rows.unionByName(spark.createDataFrame([(30_000, 3, "n1")], "seq bigint, target_id bigint, name string"))
    assert [r["seq"] for r in acceptance.clashing_updates(snapshot, wanted, wanted, [["name"]]).collect()] == [30_000]
