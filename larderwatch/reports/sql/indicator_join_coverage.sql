-- uses: reported_alerts, typed_gdp
SELECT reporter, alert_year, count(*) AS alerts,
       (SELECT coalesce(min(if(g.country = a.reporter, 'exact', 'loose')), 'none') FROM typed_gdp g
        WHERE gdp_year = a.alert_year AND lower(rtrim(g.country, ' ')) = lower(rtrim(a.reporter, ' ')))
           AS gdp_match,
       (SELECT coalesce(min(if(t.country = a.reporter, 'exact', 'loose')), 'none') FROM youth_tobacco t
        WHERE survey_year = a.alert_year AND lower(rtrim(t.country, ' ')) = lower(rtrim(a.reporter, ' ')))
           AS tobacco_match
FROM reported_alerts a
GROUP BY reporter, alert_year
