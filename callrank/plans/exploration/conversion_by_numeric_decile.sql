WITH deciles AS (
    SELECT field, quantile_cont(x, [k / 10 FOR k IN range(11)]) AS quantiles
    FROM labelled_numbers
    GROUP BY field
),
merged AS (
    SELECT field, list_sort(list_distinct([round(q, 1) FOR q IN quantiles])) AS edges FROM deciles
),
binned AS (
    SELECT *, greatest(1, len([edge FOR edge IN edges IF edge < x]))::INT AS bin_no
    FROM labelled_numbers
    JOIN merged USING (field)
)
SELECT
    field,
    bin_no,
    edges[bin_no] AS lower_edge,
    coalesce(edges[bin_no + 1], edges[bin_no]) AS upper_edge,
    count(*) AS n,
    sum(label)::BIGINT AS conversions,
    avg(label) AS conversion_rate
FROM binned
GROUP BY field, bin_no, edges
