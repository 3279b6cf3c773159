SELECT * FROM population_report
