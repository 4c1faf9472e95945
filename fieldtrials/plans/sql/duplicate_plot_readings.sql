-- Plots that appear more than once after the merge.
-- Uses: merge_plot_data
SELECT test, loc, year, genotype, code, rep, plot, count(*) AS n_rows,
       count(DISTINCT nir_no) AS n_nir, count(DISTINCT twt_date_time) AS n_twt
FROM merge_plot_data
GROUP BY test, loc, year, genotype, code, rep, plot
HAVING count(*) > 1
