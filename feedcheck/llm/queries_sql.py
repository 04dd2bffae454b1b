"""DuckDB reference implementations of the `queries` expressible in SQL. Brute force, for small inputs only."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
with recursive split as (select doc_id, {_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} as words from documents),
shingles as (
    select distinct doc_id, unnest([words[i:i + 3] for i in range(1, greatest(len(words) - 2, 2))]) as shingle
    from split where len(words) > 0
),
sizes as (select doc_id, count(shingle) as size from documents left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as common from shingles a join shingles b using (shingle)
    group by all
),
links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 80 * (a.size + b.size - common)
),
reached(doc_id, target) as (
    select doc_id, doc_id from documents union select doc_id, other from reached join links on one = target
)
select doc_id, size as n_shingles, min(target) as component_id, doc_id = min(target) as kept
from reached join sizes using (doc_id) group by doc_id, size
"""

REPEATED_PASSAGES_SQL = f"""
with split as (select doc_id, {_WORDS_SQL.format("text")} as words from documents),
places as (
    select doc_id, unnest(range(len(words))) as place, unnest(words) as word,
        unnest([words[i + 1:i + 13] for i in range(len(words))]) as ahead
    from split
),
starts as (select *, len(ahead) = 13 and doc_id > min(doc_id) over (partition by ahead) as repeats from places),
judged as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 12 preceding) as removed from starts
)
select doc_id, count(word) as n_words, count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from documents left join judged using (doc_id) group by doc_id
"""

BENCHMARK_HITS_SQL = f"""
with items as (select item_id::varchar as item_id, {_NORMALIZED_WORDS_SQL} as words from benchmark),
phrases as (
    select distinct item_id, unnest([words[i:i + 9] for i in range(1, greatest(len(words) - 8, 2))]) as phrase
    from items where len(words) > 0
),
split as (select doc_id, {_NORMALIZED_WORDS_SQL} as words from documents),
stretches as (
    select doc_id, size, unnest(range(len(words) - size + 1)) as place,
        unnest([words[i + 1:i + size] for i in range(len(words) - size + 1)]) as phrase
    from (select *, unnest((select list(distinct len(phrase)) from phrases)) as size from split)
),
hits as (select doc_id, item_id, unnest(range(place, place + size)) as hit from stretches join phrases using (phrase))
select doc_id, n_words, count(distinct hit) as n_hit, count(distinct item_id) as n_items,
    sha256(coalesce(string_agg(distinct item_id, ',' order by item_id), '')) as items_sha256,
    count(hit) > 0 as contaminated
from (select doc_id, len(words) as n_words from split) left join hits using (doc_id) group by doc_id, n_words
"""
