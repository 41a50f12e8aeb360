"""Text-node extraction on small hand-written pages (all values made up)."""

from courtside.functions.html_nodes import extract_nodes


def test_table_cells_and_links_direct_text_only():
    html = ("<html><head><script>var s = '<td>x</td>';</script></head><body><table>"
            "<tr><th>Rk</th><th>Team</th></tr>"
            "<tr><td>1</td><td><a href='t'>Alpha St.</a> <span>3</span></td><td><a>East</a></td>"
            "<td>31-3</td><td>+.032</td><td class='b'><span>7</span></td></tr></table></body></html>")
    n = extract_nodes(html)
    assert n["cells"] == ["1", "31-3", "+.032"]
    assert n["links"] == ["Alpha St.", "East"]


def test_unclosed_cells_and_truncated_page():
    n = extract_nodes("<table><tr><td>1<td>2<tr><td>3</td><td><a>X</a>")
    assert n["cells"] == ["1", "2", "3"]
    assert n["links"] == ["X"]


def test_bare_nbsp_kept_and_entities_decoded():
    html = ('<div class="ratings-page"><pre>a</pre><pre><b>&nbsp    7  Beta A&amp;M* =</b>'
            '<font>&nbsp  91.2</font></pre></div>')
    n = extract_nodes(html)
    assert n["pre2"] == ["&nbsp    7  Beta A&M* =", "&nbsp  91.2"]
    assert n["fonts"] == ["&nbsp  91.2"]


def test_only_second_pre_child_of_the_page_div():
    html = ('<pre>outside</pre><div class="other"><pre>x</pre><pre>not this</pre></div>'
            '<div class="ratings-page"><pre>first</pre><p><pre>nested</pre></p><pre>second</pre></div>')
    assert extract_nodes(html)["pre2"] == ["second"]


def test_fonts_outside_page_div_ignored_and_missing_page():
    assert extract_nodes("<font>x</font><div class='ratings-page'><font>y</font></div>")["fonts"] == ["y"]
    assert extract_nodes(None) is None


def test_bare_nbsp_before_a_digit_and_header_cells_in_text_pages():
    html = ('<div class="ratings-page"><pre>a</pre><pre>&nbsp7 Beta =<table><tr><th>Rk <font>no</font></th><td>x</td></tr></table></pre></div>')
    n = extract_nodes(html)
    assert n["pre2"] == ["&nbsp7 Beta =", "x"] and n["fonts"] == []


def test_pages_beyond_one_slice_keep_their_places():
    import pyarrow as pa
    from courtside.functions.html_nodes import PAGES_AT_ONCE, page_nodes_udf
    pages = [None if i % 5 == 0 else f"<table><tr><td>{i}</td></tr></table>" for i in range(2 * PAGES_AT_ONCE + 3)]
    got = page_nodes_udf.func(pa.array(pages)).to_pylist()
    assert [g and g["cells"] for g in got] == [None if p is None else [str(i)] for i, p in enumerate(pages)]
