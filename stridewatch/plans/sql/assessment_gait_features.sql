SELECT customer, assessment_no, duration_s, median(pause_s) AS median_interval_s,
       max(pause_s) AS longest_interval_s, stddev_samp(pause_s) / avg(pause_s) AS variation,
       abs(sum(if(interval_no % 2 = 1, pause_s, -pause_s)) FILTER (interval_no <= 28)) / duration_s
           AS asymmetry,
       sum(pause_s * sign(interval_no - 15)) / duration_s AS slowdown
FROM assessments JOIN steps USING (customer, assessment_no)
WHERE unbroken AND interval_no > 0
GROUP BY customer, assessment_no, duration_s
