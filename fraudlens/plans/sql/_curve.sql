by_score AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scores GROUP BY model_name, score
),
curve AS (
  SELECT model_name, score, pos, neg,
    sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY model_name) AS p,
    sum(neg) OVER (PARTITION BY model_name) AS n
  FROM by_score
),
areas AS (
  SELECT model_name,
    CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (max(p) * max(n)) END AS roc_auc,
    CASE WHEN max(p) > 0 THEN sum(pos * (tp / (tp + fp))) / max(p) END AS average_precision
  FROM curve GROUP BY model_name
),
confusion AS (
  SELECT model_name,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scores GROUP BY model_name
),
evaluation AS (
  SELECT c.model_name, a.roc_auc AS auc_roc, a.average_precision AS auc_pr,
    CASE WHEN 2 * c.tp + c.fp + c.fn > 0 THEN 2.0 * c.tp / (2 * c.tp + c.fp + c.fn) ELSE 0.0 END AS f1,
    c.tn, c.fp, c.fn, c.tp
  FROM confusion c LEFT JOIN areas a USING (model_name)
)
