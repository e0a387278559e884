PIVOT (FROM facts WHERE length(periode) = 7)
ON indicateurs_analyse IN (
    'Prod_val_regie' AS prod_val_regie,
    'Jours_produits_regie' AS jours_produits_regie,
    'Jours_imputés' AS jours_imputes,
    'Jours_consommés' AS jours_consommes,
    'Jours Produits & Absences' AS jours_produits_et_absences,
    'Jours absences' AS jours_absences,
    'Jours Vendus' AS jours_vendus,
    'Jours Achetés' AS jours_achetes,
    'Jours Achetés (Raf)' AS jours_achetes_raf,
    'Jours Achetés (YTD)' AS jours_achetes_ytd,
    'TJM Annuel' AS tjm_annuel,
    'TJM Mensuel' AS tjm_mensuel,
    'TJM Annuel Acheté' AS tjm_annuel_achete,
    'TJM Mensuel Acheté' AS tjm_mensuel_achete,
    'RAF_jours_produits_regie' AS raf_jours_produits_regie,
    'Raf_prod_val_regie' AS raf_prod_val_regie,
    'Raf_prod_jh_forfait' AS raf_prod_jh_forfait,
    'Raf_prod_val_forfait' AS raf_prod_val_forfait,
    'Marge HT Régie' AS marge_ht_regie,
    'Marge HT Forfait' AS marge_ht_forfait,
    'Valorisation_jours_conso' AS valorisation_jours_conso,
    'Valorisation' AS valorisation,
    'Valorisation Acheté' AS valorisation_achete,
    'Valorisation Vendu' AS valorisation_vendu,
    'Montant Acheté (Raf)' AS montant_achete_raf,
    'Montant Acheté (YTD)' AS montant_achete_ytd,
    'Effectif mensuel' AS effectif_mensuel
)
USING max(value_num)
GROUP BY periode, version_fpm, imputation, organisation, ressource
