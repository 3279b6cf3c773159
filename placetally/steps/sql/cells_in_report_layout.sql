SELECT * FROM report_details
