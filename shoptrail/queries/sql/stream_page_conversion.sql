FROM {{page_conversion}}
