SELECT
    count(*) AS n_plots,
    avg(n) AS mean_words,
    stddev_samp(n) AS std_words,
    min(n) AS min_words,
    quantile_cont(n, 0.25) AS q1,
    quantile_cont(n, 0.5) AS q2,
    quantile_cont(n, 0.75) AS q3,
    max(n) AS max_words
FROM (SELECT len(string_split(coalesce(plot, ''), ' ')) AS n FROM plots)
