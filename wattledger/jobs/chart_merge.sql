SELECT * FROM edited_chart
