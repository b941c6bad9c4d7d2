"""Dimension and fact tables for the racing warehouses, which differ as follows.

=============  =====================================  ========================  ==============
Warehouse      Contents                               On failed key lookup      Load type
=============  =====================================  ========================  ==============
star           6 dimensions, 5 facts, no sprints      drops the fact row        full
constellation  7 dimensions, 6 facts, more measures   leaves a null key         full
history        as above, plus versions and weekends   uses the unknown member   incremental
=============  =====================================  ========================  ==============
"""
