SELECT service_id, link_id, verdict FROM teardown_requests
