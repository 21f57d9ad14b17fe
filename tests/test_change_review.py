"""Change-request jobs against brute-force Python versions and DuckDB.

The brute-force matcher below works segment by segment with recursion, a
different method from the library's regex translation, so the two check each
other.
"""

import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import Row

from tidewater.functions.gitignore import BUILTIN_PATTERNS, clean_line, pattern_regex
from tidewater.plans import change_review as cr

BUDGET = 150_000
LIMIT = 30_000


def _seg_match(glob: str, text: str) -> bool:
    """fnmatch of one segment with *, ?, [..] (! or ^ negates) and backslash escapes."""
    if not glob:
        return not text
    c = glob[0]
    if c == "*":
        return any(_seg_match(glob[1:], text[k:]) for k in range(len(text) + 1))
    if c == "\\" and len(glob) > 1:
        return bool(text) and text[0] == glob[1] and _seg_match(glob[2:], text[1:])
    if c == "?":
        return bool(text) and _seg_match(glob[1:], text[1:])
    if c == "[":
        j = 1
        neg = j < len(glob) and glob[j] in "!^"
        if neg:
            j += 1
        k = j + 1 if j < len(glob) and glob[j] == "]" else j
        while k < len(glob) and glob[k] != "]":
            k += 1
        if k < len(glob):
            body, rest = glob[j:k], glob[k + 1 :]
            if not text:
                return False
            hit, i = False, 0
            while i < len(body):
                if i + 2 < len(body) and body[i + 1] == "-":
                    hit = hit or body[i] <= text[0] <= body[i + 2]
                    i += 3
                else:
                    hit = hit or body[i] == text[0]
                    i += 1
            return hit != neg and _seg_match(rest, text[1:])
        return bool(text) and text[0] == "[" and _seg_match(glob[1:], text[1:])
    return bool(text) and text[0] == c and _seg_match(glob[1:], text[1:])


def _segs_match(pat: list[str], segs: list[str], must_have_more: bool) -> bool:
    """Whether ``pat`` matches a prefix of ``segs`` (the whole of it, or a directory above)."""
    if not pat:
        return bool(segs) if must_have_more else True
    head = pat[0]
    if head == "**":
        return any(_segs_match(pat[1:], segs[k:], must_have_more) for k in range(len(segs) + 1))
    if not segs:
        return False
    if head == "*":
        ok = bool(segs[0])
    else:
        ok = _seg_match(head, segs[0])
    return ok and _segs_match(pat[1:], segs[1:], must_have_more)


def wildmatch(pattern: str, path: str) -> bool:
    """Brute-force gitwildmatch of a pattern (negation mark removed) against a path."""
    if path.startswith("/"):
        path = path[1:]
    elif path.startswith("./"):
        path = path[2:]
    segs = path.split("/")
    if pattern == "**/":
        return len(segs) > 1
    dir_only = pattern.endswith("/")
    body = pattern[:-1] if dir_only else pattern
    anchored = "/" in body
    pat = [s for i, s in enumerate(body.split("/")) if not (i == 0 and s == "")]
    collapsed = []
    for s in pat:
        if not (s == "**" and collapsed and collapsed[-1] == "**"):
            collapsed.append(s)
    pat = collapsed
    if pat == ["**"]:
        return bool(path) and (not dir_only or len(segs) > 1)
    if pat and pat[-1] == "**":
        return _segs_match(pat[:-1], segs, True) if anchored else any(
            _segs_match(pat[:-1], segs[k:], True) for k in range(len(segs))
        )
    starts = [0] if anchored else range(len(segs))
    return any(_segs_match(pat, segs[k:], dir_only) for k in starts)


def rule_of(patterns: list[str], path: str):
    rule = None
    for p in patterns:
        if wildmatch(p[1:] if p.startswith("!") else p, path):
            rule = p
    return rule


@pytest.mark.parametrize(
    "pattern,path,expected",
    [
        ("*.lock", "yarn.lock", True),
        ("*.lock", "a/b/Cargo.lock", True),
        ("*.lock", "a.lock/inner.txt", True),
        ("*.lock", "a.LOCK", False),
        ("build/", "build/x.o", True),
        ("build/", "src/build/x.o", True),
        ("build/", "build", False),
        ("/checkpoints", "checkpoints/a.pt", True),
        ("/checkpoints", "x/checkpoints", False),
        ("logs/*", "logs/a.txt", True),
        ("logs/*", "x/logs/a.txt", False),
        ("docs/**/*.png", "docs/a.png", True),
        ("docs/**/*.png", "docs/x/y/a.png", True),
        ("**/generated/**", "a/generated/b.go", True),
        ("**/generated/**", "generated/b.go", True),
        ("tmp?/", "tmp1/a", True),
        ("tmp?/", "tmp/a", False),
        ("[Tt]est[Oo]ut/", "TestOut/r.txt", True),
        ("[Tt]est[Oo]ut/", "tESTOut/r.txt", False),
        ("\\#notes.txt", "#notes.txt", True),
        ("api/*.pb.go", "api/x.pb.go", True),
        ("api/*.pb.go", "api/v1/x.pb.go", False),
        ("coverage/**", "coverage/summary.txt", True),
        ("*.tfstate.*", "prod.tfstate.backup", True),
        ("[!a]*.md", "b.md", True),
        ("[!a]*.md", "a.md", False),
        ("[a-c]x", "bx", True),
        ("**/", "a/b", True),
        ("**/", "a", False),
    ],
)
def test_pattern_translation(spark, pattern, path, expected):
    regex = pattern_regex(pattern)[0]
    got = spark.createDataFrame([Row(p=path)]).selectExpr(f"p rlike '{regex.replace(chr(92), chr(92) * 2)}' AS m").first().m
    assert got == expected
    assert wildmatch(pattern, path) == expected


def test_comment_blank_and_invalid_lines():
    assert clean_line("  # note") is None
    assert clean_line(" \t ") is None
    assert clean_line("trailing.txt   ") == "trailing.txt"
    assert pattern_regex("/") is None
    with pytest.raises(ValueError):
        pattern_regex("!")
    with pytest.raises(ValueError):
        pattern_regex("abc\\")


def _load(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")

    def get(sql):
        return con.execute(sql).fetchall()

    files = get(
        f"SELECT DISTINCT change_id, position, filename, patch FROM read_parquet('{tables_dir}/change_files.parquet')"
    )
    repo_of = dict(get(f"SELECT change_id, repo FROM read_parquet('{tables_dir}/change_requests.parquet')"))
    rules = defaultdict(list)
    for repo, line_no, line in sorted(
        get(f"SELECT DISTINCT repo, line_no, line FROM read_parquet('{tables_dir}/ignore_rules.parquet')")
    ):
        p = clean_line(line)
        if p is not None:
            rules[repo].append((line_no, p))
    return files, repo_of, rules


@pytest.fixture(params=["sf0.01", "odd"])
def change_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _patterns_by_change(repo_of, rules):
    return lambda cid: [p for _, p in rules.get(repo_of[cid], [])] + list(BUILTIN_PATTERNS)


@pytest.fixture()
def small_changes(spark, tmp_dir):
    """Two made-up changes: one with a file of every kind, one whose files are all skipped."""
    files = [
        (1, 3, "docs/long.md", "x" * 41),
        (1, 1, "src/a.py", "+one"),
        (1, 2, "logo.png", None),
        (1, 4, "src/b.py", None),
        (1, 5, "build/c.py", "+built"),
        (1, 6, "src/d.py", "+four"),
        (2, 1, "poetry.lock", "+pin"),
        (3, 1, "notes.pdf", "+no change request"),
    ]
    tables = {
        "change_files": spark.createDataFrame(
            [(c, p, f, "modified", 1, 0, x) for c, p, f, x in files],
            "change_id BIGINT, position INT, filename STRING, status STRING, additions INT, deletions INT, patch STRING",
        ),
        "change_requests": spark.createDataFrame([(1, "r"), (2, "r")], "change_id BIGINT, repo STRING"),
        "ignore_rules": spark.createDataFrame([("r", 1, "build/")], "repo STRING, line_no INT, line STRING"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_dir}/{name}.parquet")
    return tmp_dir


def test_bundle_shows_skips_and_omits_files(spark, small_changes):
    rows = cr.bundle_change_files(spark, small_changes, item_limit=40, budget=1000).collect()
    expected = (
        "=== File: src/a.py ===\n+one\n\n"
        "=== File: docs/long.md ===\n[File patch omitted: Exceeds single-file size limit]\n\n"
        "=== File: src/b.py ===\n[File modified, but no patch details available]\n\n"
        "=== File: src/d.py ===\n+four\n"
    )
    assert [(r.change_id, r.bundle, r.truncated) for r in rows] == [(1, expected, False)]


def test_bundle_ends_with_a_mark_once_its_budget_is_used(spark, small_changes):
    row = cr.bundle_change_files(spark, small_changes, item_limit=40, budget=28).first()
    assert row.truncated
    assert row.bundle == "=== File: src/a.py ===\n+one\n\n\n\n... [TRUNCATED: MAX CHARACTER LIMIT REACHED] ..."


def test_file_of_an_unknown_change_has_the_builtin_patterns(spark, small_changes):
    flags = {(r.change_id, r.position): r.rule for r in cr.path_ignore_flags(spark, small_changes).collect()}
    assert flags[(3, 1)] == "*.pdf" and flags[(1, 5)] == "build/" and len(flags) == 8


def test_path_ignore_flags_match_brute_force(spark, change_dir):
    files, repo_of, rules = _load(change_dir)
    pats = _patterns_by_change(repo_of, rules)
    expected = {}
    for cid, pos, name, _ in files:
        rule = rule_of(pats(cid), name)
        expected[(cid, pos)] = (name, rule is not None and not rule.startswith("!"), rule)
    got = {(r.change_id, r.position): (r.filename, r.ignored, r.rule) for r in cr.path_ignore_flags(spark, change_dir).collect()}
    assert got == expected


def test_ignore_rule_usage_matches_brute_force(spark, change_dir):
    files, repo_of, rules = _load(change_dir)
    pats = _patterns_by_change(repo_of, rules)
    matches, decisive = defaultdict(int), defaultdict(int)
    for cid, _, name, _ in files:
        repo = repo_of[cid]
        last = None
        for line_no, p in rules.get(repo, []):
            if wildmatch(p[1:] if p.startswith("!") else p, name):
                matches[(repo, line_no)] += 1
                last = line_no
        if last is not None and rule_of(pats(cid)[len(rules.get(repo, [])):], name) is None:
            decisive[(repo, last)] += 1
    expected = {
        (repo, n): (p, matches[(repo, n)], decisive[(repo, n)]) for repo, lines in rules.items() for n, p in lines
    }
    got = {(r.repo, r.line_no): (r.pattern, r.matches, r.decisive) for r in cr.ignore_rule_usage(spark, change_dir).collect()}
    assert got == expected


def test_change_size_summary(spark, change_dir):
    files, repo_of, rules = _load(change_dir)
    pats = _patterns_by_change(repo_of, rules)
    stats = defaultdict(lambda: [0, 0, 0])
    for cid, _, name, patch in files:
        rule = rule_of(pats(cid), name)
        s = stats[cid]
        s[0] += 1
        s[1] += rule is not None and not rule.startswith("!")
        s[2] += not patch
    got = {r.change_id: r for r in cr.change_size_summary(spark, change_dir).collect()}
    assert set(got) == set(repo_of)
    for cid, r in got.items():
        assert [r.files, r.ignored_files, r.no_patch] == stats.get(cid, [0, 0, 0])


def test_cochange_components_match_union_find(spark, change_dir):
    files, repo_of, _ = _load(change_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_change = defaultdict(set)
    for cid, _, name, _ in files:
        node = (repo_of[cid], name)
        parent.setdefault(node, node)
        by_change[cid].add(node)
    for nodes in by_change.values():
        nodes = sorted(nodes)
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    expected = {}
    for group in members.values():
        label = min(name for _, name in group)
        for repo, name in group:
            expected[(repo, name)] = (label, len(group))
    got = {(r.repo, r.filename): (r.component, r.size) for r in cr.cochange_file_components(spark, change_dir).collect()}
    assert got == expected


@pytest.mark.parametrize(
    "query,sql",
    [
        ("patch_line_check", cr.PATCH_LINE_CHECK_SQL),
        ("file_change_frequency", cr.FILE_CHANGE_FREQUENCY_SQL),
        ("merge_time_by_repo", cr.MERGE_TIME_BY_REPO_SQL),
        ("author_activity", cr.AUTHOR_ACTIVITY_SQL),
    ],
)
def test_reports_match_duckdb(spark, change_dir, duckdb_rows, norm, query, sql):
    got = getattr(cr, query)(spark, change_dir).collect()
    expected = duckdb_rows(change_dir, sql, ["change_files", "change_requests"])
    assert norm(got) == norm(expected)


def test_named_texts_bundle_with_builtin_patterns_only(spark):
    rows = [
        Row(group="a", position=1, name="x/readme.txt", body="hello"),
        Row(group="a", position=2, name="x/pkg.lock", body="skipped"),
        Row(group="a", position=3, name="x/empty.txt", body=""),
        Row(group="a", position=3, name="x/empty.txt", body=""),
        Row(group="a", position=4, name="x/big.txt", body="y" * 40),
        Row(group="a", position=5, name="x/late.txt", body="z"),
        Row(group="b", position=1, name="only.png", body="binary"),
        Row(group=None, position=7, name="n/none.txt", body=None),
    ]
    df = spark.createDataFrame(rows, "group string, position int, name string, body string")
    got = {r.group: (r.bundle, r.truncated) for r in cr.bundle_named_texts(df, item_limit=30, budget=100).collect()}
    no_patch = "[File modified, but no patch details available]\n"
    assert got == {
        "a": (
            f"=== File: x/readme.txt ===\nhello\n\n=== File: x/empty.txt ===\n{no_patch}"
            "\n\n\n... [TRUNCATED: MAX CHARACTER LIMIT REACHED] ...",
            True,
        ),
        None: (f"=== File: n/none.txt ===\n{no_patch}", False),
    }
