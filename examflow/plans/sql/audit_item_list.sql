SELECT n AS requested_name, n IN (SELECT lower(content_item_name) FROM item_versions) AS found
FROM (VALUES ('anchor-calib-001'), ('cj-00000'), ('stem-00011'), ('no-such-item')) t(n)
