from playrec.plans.pipeline import main

main()
