-- with: feed
SELECT upload_id, line_no, reason FROM feed_judged WHERE reason IS NOT NULL
