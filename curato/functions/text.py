"""Free-text rules: HTML stripping, viewing hours, notices, titles and the
split of a description template into hours and notice lines.

All rules are Java regular expressions run by `regexp_replace` and array
functions, so long texts are processed whole, on the executors, without
Python.  `W` below is Java white space (`\\p{javaWhitespace}`, which
includes U+3000 but not U+00A0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

W = r"\p{javaWhitespace}"

# Decorative symbols removed from hours and notices.
DECORATIONS = "▶◆◇■□●○★☆△▲▽▼◀►▷"

# Labels after which the viewing hours follow: 관람시간 (viewing hours),
# 운영 시간 (opening hours, any inner white space) and 관람일정 (schedule).
HOURS_LABELS = rf"관람시간|운영{W}*시간|관람일정"

# Section headers of the description template that carry no content.
TEMPLATE_HEADERS = ("[전시개요]", "[티켓사용 안내]")

# The template's line that holds the viewing hours.
TEMPLATE_HOURS = r"(?U)^관람시간\s*[:：]?\s*(.+)"

# Python's notion of a line break and of white space, as used by the
# template split (str.splitlines and str.strip).
_LINE_BREAKS = r"\r\n|[\n\x0b\x0c\r\x1c\x1d\x1e\x85\u2028\u2029]"
_PY_SPACE = r"[\s\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c) -> Column:
    """Each tag and each lower-case or numeric entity becomes one space."""
    return F.regexp_replace(_col(c), r"<[^>]+>|&[a-z0-9#]+;", " ")


def _collapse(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, rf"{W}{{2,}}", " "))


def clean_hours(c) -> Column:
    """The viewing hours after the last hours label, without bullets,
    footnotes (from ※ on) and decorations."""
    s = strip_html(c)
    s = F.regexp_replace(s, rf"(?s)^.*(?:{HOURS_LABELS}){W}*[\[\]【】〔〕：:）]*{W}*", "")
    s = F.regexp_replace(s, rf"(?:^|{W}+)[-·*•,]+{W}*", " ")
    s = _collapse(s)
    s = F.regexp_replace(s, rf"(?s){W}*※.*", "")
    s = F.regexp_replace(s, rf"[{DECORATIONS}\[\]【】〔〕（）｛｝［］]", " ")
    return _collapse(s)


def clean_notice(c) -> Column:
    """Notice text without the 'About | Exhibition' heading, full-width
    bracket groups and symbols; inner spacing is kept."""
    s = strip_html(c)
    s = F.regexp_replace(s, rf"(?i)^About{W}*[|｜]{W}*Exhibition", " ")
    s = F.regexp_replace(s, r"［[^］]+］", " ")
    s = F.regexp_replace(s, rf"[※{DECORATIONS}*·,:：]+", " ")
    return F.trim(s)


def clean_title(c) -> Column:
    """The title without one leading bracketed tag such as [얼리버드] or 【서울】."""
    return F.regexp_replace(_col(c), rf"^{W}*[\[［【〔][^\]］】〕]*[\]］】〕]{W}*", "")


def template_lines(c) -> Column:
    """Content lines of a description template: <br> variants become line
    breaks, other tags vanish, lines are stripped, empty lines and section
    headers are dropped."""
    s = F.regexp_replace(_col(c), r"(?U)<br\s*/?>", "\n")
    s = F.regexp_replace(s, r"<[^>]+>", "")
    lines = F.transform(
        F.split(s, _LINE_BREAKS),
        lambda x: F.regexp_replace(x, rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$", ""),
    )
    headers = F.array(*[F.lit(h) for h in TEMPLATE_HEADERS])
    return F.filter(lines, lambda x: (x != "") & ~F.array_contains(headers, x))


def split_lines(lines, template) -> tuple[Column, Column]:
    """(hours, notice) from a template's content lines.

    `lines` should be a column already projected with `template_lines`:
    Spark does not share sub-expressions that hold lambda functions, so
    building the lines inside the same projection would split the text
    once for every use below.  hours is taken from the last line that
    starts with the viewing-hours label; notice joins every other line
    with a newline, NULL if none.  An empty or missing template gives
    NULL for both.
    """
    lines, template = _col(lines), _col(template)
    matched = F.filter(lines, lambda x: x.rlike(TEMPLATE_HOURS))
    rest = F.filter(lines, lambda x: ~x.rlike(TEMPLATE_HOURS))
    last = F.try_element_at(matched, F.lit(-1))
    hours = F.regexp_replace(
        F.regexp_extract(last, TEMPLATE_HOURS, 1), rf"(?U)^{_PY_SPACE}+|{_PY_SPACE}+$", ""
    )
    usable = template.isNotNull() & (template != "")
    hours = F.when(usable & (F.size(matched) > 0), hours)
    notice = F.when(usable & (F.size(rest) > 0), F.array_join(rest, "\n"))
    return hours, notice


def split_template(c) -> tuple[Column, Column]:
    """(hours, notice) of a description template, for small inputs; on
    tables, project `template_lines` first and use `split_lines`."""
    return split_lines(template_lines(c), c)
