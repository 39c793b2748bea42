WITH a AS (SELECT DISTINCT baseloanid FROM lp_mar23),
b AS (
    SELECT DISTINCT baseloanid FROM curated_tape
    WHERE date = DATE '2023-03-31' AND productid = 6 AND baseloanid NOT IN (SELECT baseloanid FROM exclusion_criteria WHERE upper(rtrim(criteria)) = 'SOLD')
)
SELECT baseloanid, 'not_in_book' AS side FROM a WHERE baseloanid NOT IN (SELECT baseloanid FROM b)
UNION ALL
SELECT baseloanid, 'not_listed' FROM b WHERE baseloanid NOT IN (SELECT baseloanid FROM a)
