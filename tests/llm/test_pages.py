"""Main texts of made-up pages."""

from logweave.llm.pages import extract_text, main_text, parse, site_templates


def text_of(page: str) -> str:
    return main_text(parse(page), set())


def test_template_without_telling_names_is_found_by_counting(spark):
    page = ("<html><body><div class='x1'><a href='/{0}'>link {0}</a></div><div><p>Story {0} &amp; more</p><p>Same line</p></div>"
            "<article><h1>Title {0}</h1><p>Shared paragraph</p></article><div><p>Call us</p></div></body></html>")
    rows = [(i, "http://Site.example/a", page.format(i)) for i in range(8)]
    rows += [(8, "http://other.example/", page.format(8)), (9, None, None), (10, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages, site_templates(pages)).collect()}
    assert found[3] == "Story 3 & more\nSame line\nTitle 3\nShared paragraph"
    assert found[8] == "link 8\nStory 8 & more\nSame line\nTitle 8\nShared paragraph\nCall us"
    assert found[9] == found[10] == ""


def test_stories_in_named_parts_stay(spark):
    story = "<div class='content'><h2 class='title'><a href='/{0}'>Title {0}</a></h2><p class='text'>Story {0}</p></div>" \
        "<ul class='steps'><li>Step {0}</li></ul>"
    page = "<body><div class='top'><a href='/'>Home {0}</a></div>{1}<div class='bottom'>Call us</div></body>"
    around = {"named.example": "{0}", "id.example": "<div id='main'>{0}</div>", "role.example": "<div role='main'>{0}</div>"}
    rows = [(10 * n + i, f"http://{host}/{i}", page.format(i, main.format(story.format(i))))
            for n, (host, main) in enumerate(around.items()) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages, site_templates(pages)).collect()}
    assert found == {i: f"Title {i % 10}\nStory {i % 10}\nStep {i % 10}" for i, _, _ in rows}


def test_recurring_headings_of_a_story_stay(spark):
    page = "<body><div class='wrap'><p>Call us</p><div class='post'><h2>Story {0}</h2><p>Words {0}</p><h2>Conclusion</h2><p>End {0}</p></div></div></body>"
    pages = spark.createDataFrame([(i, "http://post.example/", page.format(i)) for i in range(6)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(pages, site_templates(pages)).collect()}
    assert found == {i: f"Story {i}\nWords {i}\nConclusion\nEnd {i}" for i in range(6)}


def test_title_in_the_header_of_an_article():
    assert text_of("<header><h1>Site</h1></header><article><header><h1>Title</h1><p>by A</p></header><p>a</p></article>") == "Title\na"


def test_notices_and_comments_outside_the_article():
    assert text_of("<div class='cookie-banner'>c</div><div class='post'>a</div><ol class='comment-list'><li>b</ol>") == "a"
    assert text_of("<main><p class='cookie-recipe'>a</p></main><div class='post has-sidebar'>b</div>") == "a\nb"


def test_deeply_nested_pages(spark):
    deep = 100_000
    pages = [f"{'<b>' * deep}a", f"{'<div>' * deep}a", "<b>a</i>" * deep, "<article>" * deep + "a", "<main><b>a" * deep, "<p><b>" * deep + "a"]
    rows = [(i, f"http://deep{i}.example/", page) for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_text(docs, site_templates(docs)).collect()}
    assert [len(found[i]) for i in range(6)] == [1, 1, deep, 1, 2 * deep - 1, 1]


def test_odd_markup():
    assert text_of("<p>a<b> b\n\t c<p>d<script>var x='</p>'</script><br>e") == "a b c\nd e"
    assert text_of("<main>x &lt; y &#233; &nbsp;z</main><!-- <p>no</p> <footer>f</footer>") == "x < y é z"
    assert text_of("<article>ok<div class='reader comments'>hm</div><form>f</form></article><nav>n</nav>") == "ok"
    assert text_of("1 < 2 and <3") == "1 < 2 and <3"
    assert text_of("<ul><li>a<li>b<ul><li>c</ul></ul></div></p>d") == "a\nb\nc\nd"


def test_names_drop_no_part_of_the_article():
    assert text_of("<body class='has-sidebar'><article class='post comments-open'><h2 id='related-work'>a</h2>"
                   "<section id='social-effects'>b</section><h2 id='notice'>c</h2></article></body>") == "a\nb\nc"
    assert text_of("<body class='sidebar'><main class='social'>a</main><div class='box related'><article>b</article></div>") == "a"


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages, site_templates(pages)).count() == 0
