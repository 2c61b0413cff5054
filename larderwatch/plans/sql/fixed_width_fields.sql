SELECT reference,
       if(subject = '', '', lpad(subject, 30, 'x')) AS subject,
       if(product = '', '', lpad(product, 255, 'x')) AS product,
       if(product_category = '', '', lpad(product_category, 255, 'x')) AS product_category,
       if(risk_decision = '', '', lpad(risk_decision, 255, 'x')) AS risk_decision,
       if(distribution_status = '', '', lpad(distribution_status, 1000, 'x')) AS distribution_status
FROM notifications
