SELECT * FROM {{regional_sales}} rs WHERE region = 'Southeast'
