-- What each check counts as a failure.
SELECT * FROM (VALUES
    ('I01', 'Retailer table of the wrong size'),
    ('I02', 'Connection table of the wrong size'),
    ('I03', 'Usage table of the wrong size'),
    ('I04', 'Surplus rows per connection id'),
    ('I05', 'Surplus rows per consumption id'),
    ('I06', 'Unknown retailers in the register'),
    ('I07', 'Unknown connections in the usage'),
    ('I08', 'Categories not priced in every year'),
    ('I09', 'Categories with several groups or control types'),
    ('I10', 'Unexpected or missing billing months'),
    ('I11', 'Connections without 16 months'),
    ('I12', 'Rows with a wrong day count'),
    ('I13', 'Negative band values'),
    ('I14', 'Rows whose bands miss their total'),
    ('I15', 'Rows not labelled Simulated'),
    ('B01', 'Lines too many or too few'),
    ('B02', 'Bills too many or too few'),
    ('B03', 'Lines without a rate'),
    ('B04', 'Lines whose rate does not cover the period'),
    ('B05', 'Lines whose quantity and price units disagree'),
    ('B06', 'Bills without six priced components'),
    ('B07', 'Bills that are not the sum of their lines'),
    ('B08', 'Bills in the wrong price year'),
    ('B09', 'Zero-rated lines that are not free'),
    ('B10', 'Usage ids without exactly one bill'),
    ('S01', 'Statements more or fewer than billed bills'),
    ('S02', 'Lines more or fewer than stated'),
    ('S03', 'Labels without a statement'),
    ('S04', 'Root causes that no label carries'),
    ('S05', 'Labels without a material impact'),
    ('S06', 'Lines without a charge'),
    ('S07', 'Redelivered lines'),
    ('R01', 'Bills more or fewer than usage ids'),
    ('R02', 'Bills on one side only'),
    ('R03', 'Faulty bills that pass'),
    ('R04', 'Cleared bills in review'),
    ('R05', 'Faulty bills that are not reconciled'),
    ('R06', 'Faulty bills given another cause'),
    ('R07', 'False positives'),
    ('R08', 'False negatives'),
    ('R09', 'Statements that are not the sum of their lines'),
    ('R10', 'Faulty bills with another impact than audited'),
    ('R11', 'Bills without consumption'),
    ('P01', 'Impact rows too many or too few'),
    ('P02', 'Months absent from the impact'),
    ('P03', 'Impact rows without both charges'),
    ('P04', 'Impacts that are not new minus old'),
    ('P05', 'Monthly rows too many or too few'),
    ('P06', 'Retailer rows too many or too few'),
    ('P07', 'Category rows too many or too few'),
    ('P08', 'Bills that the months gain or lose'),
    ('P09', 'Exceptions that the months gain or lose'),
    ('P10', 'Months whose net variance is not billed minus expected'),
    ('Q01', 'Repeated connection ids'),
    ('Q02', 'Repeated consumption ids'),
    ('Q03', 'Usage of unknown connections'),
    ('Q04', 'Connections of unknown retailers'),
    ('Q05', 'Usage with a negative band'),
    ('Q06', 'Bands that miss their total'),
    ('Q07', 'Bills without six components'),
    ('SQL01', 'Expected bills more or fewer in SQL'),
    ('SQL02', 'Bills in one calculation only'),
    ('SQL03', 'Bills whose expected amounts disagree'),
    ('SQL04', 'SQL bills without six components'),
    ('SQL05', 'Reconciled bills more or fewer in SQL'),
    ('SQL06', 'Exceptions more or fewer in SQL'),
    ('SQL07', 'Monthly rows more or fewer in SQL'),
    ('SQL08', 'Data-quality failures found in SQL')
) AS checks(test_id, failures_are)
