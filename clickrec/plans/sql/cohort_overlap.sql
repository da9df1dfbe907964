-- Users present in both cohorts, with their row count in each.
WITH tr AS (SELECT userid, count(*) AS train_rows FROM train_log GROUP BY userid),
     te AS (SELECT userid, count(*) AS test_rows FROM test_log GROUP BY userid)
SELECT tr.userid, train_rows, test_rows FROM tr JOIN te USING (userid)
