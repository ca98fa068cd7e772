-- frequent_article_pairs: Article pairs added to at least two common carts.
WITH ca AS (
  SELECT DISTINCT cartID, articleID FROM cart_events WHERE changeType = 'ADDED'
)
SELECT a.articleID AS article_a, b.articleID AS article_b, count(*) AS carts
FROM ca a JOIN ca b ON a.cartID = b.cartID AND a.articleID < b.articleID
GROUP BY 1, 2 HAVING count(*) >= 2
